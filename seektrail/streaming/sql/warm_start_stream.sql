-- uses: first_visits, bookmark_transitions, first_arrivals, toggle_arrivals
WITH seen AS (
    SELECT user_id, count(*) AS total_cover
    FROM (SELECT user_id, url FROM first_visits UNION SELECT user_id, url FROM first_arrivals)
    GROUP BY user_id
),
marked AS (
    SELECT user_id, last(delta ORDER BY era, ts_ms, seq) = 1 AS kept
    FROM (
        SELECT user_id, url, delta, 0 AS era, ts_ms, seq FROM bookmark_transitions
        UNION ALL
        SELECT user_id, url, delta, 1, 0, place FROM toggle_arrivals
    )
    GROUP BY user_id, url
    HAVING max(delta) = 1
),
marks AS (
    SELECT user_id, count(*) FILTER (kept) AS relevant_bookmarks FROM marked GROUP BY user_id
)
SELECT
    user_id,
    total_cover,
    relevant_bookmarks,
    relevant_bookmarks / total_cover AS search_precision
FROM seen
FULL JOIN marks USING (user_id)
