-- uses: attempts, attempt_records
WITH counts AS (
    SELECT
        user_id,
        start_ms,
        count(*) FILTER (source_table = 'search_queries') AS queries,
        count(DISTINCT url) FILTER (is_page) AS total_cover
    FROM attempt_records
    GROUP BY ALL
),
kept AS (
    SELECT user_id, start_ms
    FROM attempt_records
    WHERE relevant
        AND user_made
        AND url IS NOT NULL
        AND bookmark_action IN ('Bookmark', 'Unbookmark')
    GROUP BY user_id, start_ms, url
    HAVING last(bookmark_action ORDER BY ts_ms, seq) = 'Bookmark'
),
presses AS (
    SELECT *, lag(ts_ms) OVER (PARTITION BY user_id, start_ms ORDER BY ts_ms) AS previous_ms
    FROM attempt_records
    WHERE source_table = 'keystrokes' AND contains(url, 'search')
),
gaps AS (
    SELECT k.user_id, k.start_ms, k.ts_ms - k.previous_ms AS ms
    FROM presses AS k
    ANTI JOIN (SELECT * FROM attempt_records WHERE is_page OR source_table = 'search_queries') AS b
        ON b.user_id = k.user_id
        AND b.start_ms = k.start_ms
        AND b.ts_ms >= k.previous_ms
        AND b.ts_ms < k.ts_ms
),
changes AS (
    SELECT *
    FROM attempt_records
    WHERE is_page AND visit_state IN ('PageEnter', 'PageExit')
    QUALIFY visit_state <> lag(visit_state, 1, 'PageExit')
        OVER (PARTITION BY user_id, start_ms, url ORDER BY ts_ms, seq)
),
stays AS (
    SELECT
        user_id,
        start_ms,
        ts_ms - lag(ts_ms) OVER (PARTITION BY user_id, start_ms, url ORDER BY ts_ms, seq) AS ms
    FROM changes
    QUALIFY visit_state = 'PageExit'
)
SELECT
    user_id,
    start_ms,
    end_ms,
    queries,
    total_cover,
    coalesce(k.marks, 0) AS relevant_bookmarks,
    coalesce(k.marks / nullif(total_cover, 0), 0) AS search_precision,
    coalesce(g.ms, 0) / 1000 AS writing_time_s,
    coalesce(s.ms, 0) / 1000 AS total_page_stay_s
FROM attempts
JOIN counts USING (user_id, start_ms)
LEFT JOIN (SELECT user_id, start_ms, count(*) AS marks FROM kept GROUP BY ALL) AS k
    USING (user_id, start_ms)
LEFT JOIN (SELECT user_id, start_ms, sum(ms) AS ms FROM gaps GROUP BY ALL) AS g
    USING (user_id, start_ms)
LEFT JOIN (SELECT user_id, start_ms, sum(ms) AS ms FROM stays GROUP BY ALL) AS s
    USING (user_id, start_ms)
