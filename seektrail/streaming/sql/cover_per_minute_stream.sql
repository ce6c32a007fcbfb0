-- uses: first_arrivals
SELECT
    user_id,
    arrival_ms // 60000 * 60000 AS window_start_ms,
    arrival_ms // 60000 * 60000 + 60000 AS window_end_ms,
    count(*) AS new_pages
FROM first_arrivals
GROUP BY ALL
