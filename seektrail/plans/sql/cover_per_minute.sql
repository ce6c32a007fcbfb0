-- uses: first_visits
SELECT
    user_id,
    floor(ts_ms / 60000)::BIGINT * 60000 AS window_start_ms,
    floor(ts_ms / 60000)::BIGINT * 60000 + 60000 AS window_end_ms,
    count(*) AS new_pages
FROM first_visits
GROUP BY ALL
