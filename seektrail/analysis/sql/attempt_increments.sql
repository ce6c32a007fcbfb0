-- uses: attempt_records
WITH presses AS (
    SELECT *, lag(ts_ms) OVER (PARTITION BY user_id, start_ms ORDER BY ts_ms, seq) AS previous_ms
    FROM attempt_records
    WHERE source_table = 'keystrokes' AND contains(url, 'search')
),
changes AS (
    SELECT *
    FROM attempt_records
    WHERE is_page AND visit_state IN ('PageEnter', 'PageExit')
    QUALIFY visit_state <> lag(visit_state, 1, 'PageExit')
        OVER (PARTITION BY user_id, start_ms, url ORDER BY ts_ms, seq)
)
SELECT user_id, start_ms, ts_ms, source_table, seq, 'totalcover' AS metric_type, 1 AS amount
FROM attempt_records
WHERE is_page
QUALIFY row_number() OVER (PARTITION BY user_id, start_ms, url ORDER BY ts_ms, seq) = 1
UNION ALL
SELECT
    user_id, start_ms, ts_ms, source_table, seq, 'bmrelevant',
    if(bookmark_action = 'Bookmark', 1, -1)
FROM attempt_records
WHERE relevant AND user_made AND url IS NOT NULL AND bookmark_action IN ('Bookmark', 'Unbookmark')
QUALIFY bookmark_action <> lag(bookmark_action, 1, 'Unbookmark')
    OVER (PARTITION BY user_id, start_ms, url ORDER BY ts_ms, seq)
UNION ALL
SELECT user_id, start_ms, ts_ms, source_table, seq, 'writingtime', ts_ms - previous_ms
FROM presses AS k
ANTI JOIN (SELECT * FROM attempt_records WHERE is_page OR source_table = 'search_queries') AS b
    ON b.user_id = k.user_id AND b.ts_ms >= k.previous_ms AND b.ts_ms < k.ts_ms
WHERE previous_ms IS NOT NULL
UNION ALL
SELECT
    user_id, start_ms, ts_ms, source_table, seq, 'totalpagestay',
    ts_ms - lag(ts_ms) OVER (PARTITION BY user_id, start_ms, url ORDER BY ts_ms, seq)
FROM changes
QUALIFY visit_state = 'PageExit'
