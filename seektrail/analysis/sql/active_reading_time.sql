-- uses: page_stay
WITH stays AS (
    SELECT
        *,
        max(exit_ms) OVER (
            PARTITION BY user_id ORDER BY enter_ms, seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered_ms,
        (
            SELECT count(*)
            FROM page_stay AS o
            WHERE o.user_id = s.user_id AND o.enter_ms <= s.enter_ms AND s.enter_ms < o.exit_ms
        ) AS open_pages
    FROM page_stay AS s
)
SELECT
    user_id,
    sum(exit_ms - enter_ms) / 1000 AS total_page_stay_s,
    sum(greatest(exit_ms - greatest(enter_ms, covered_ms), 0)) / 1000 AS active_s,
    max(open_pages) AS max_open_pages
FROM stays
GROUP BY user_id
