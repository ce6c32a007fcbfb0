-- uses: page_visits, relevant_bookmark_actions
WITH RECURSIVE numbered AS (
    SELECT
        *,
        ((ts_ms + 3600000) // 18000000 + 1) * 18000000 AS deadline_ms,
        row_number() OVER (PARTITION BY source_table, user_id, url ORDER BY ts_ms, seq) AS step
    FROM (
        SELECT 'visits' AS source_table, seq, user_id, url, ts_ms, 1 AS delta FROM page_visits
        UNION ALL
        SELECT 'bookmarks', seq, user_id, url, ts_ms, if(bookmark_action = 'Bookmark', 1, -1)
        FROM relevant_bookmark_actions
        WHERE url IS NOT NULL AND bookmark_action IN ('Bookmark', 'Unbookmark')
    )
),
accepted AS (
    (
        SELECT *
        FROM numbered
        WHERE delta = 1
        QUALIFY step = min(step) OVER (PARTITION BY source_table, user_id, url)
    )
    UNION ALL
    (
        SELECT n.*
        FROM accepted AS a
        JOIN numbered AS n
            ON n.source_table = a.source_table AND n.user_id = a.user_id AND n.url = a.url
        WHERE n.step > a.step AND (n.delta = -1) = (a.delta = 1 AND n.ts_ms < a.deadline_ms)
        QUALIFY n.step = min(n.step) OVER (PARTITION BY n.source_table, n.user_id, n.url)
    )
)
SELECT source_table, seq, user_id, url, ts_ms, delta, if(delta = 1, deadline_ms, NULL) AS expires_ms
FROM accepted
