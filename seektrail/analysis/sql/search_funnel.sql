-- uses: attempts, attempt_records, first_seen_study
WITH queried AS (
    SELECT user_id, start_ms, min(ts_ms) AS query_ms
    FROM attempt_records
    WHERE source_table = 'search_queries'
    GROUP BY ALL
),
opened AS (
    SELECT user_id, start_ms, min(ts_ms) AS open_ms
    FROM attempt_records
    JOIN queried USING (user_id, start_ms)
    WHERE is_page AND visit_state = 'PageEnter' AND ts_ms >= query_ms
    GROUP BY ALL
),
bookmarked AS (
    SELECT user_id, start_ms, min(ts_ms) AS bookmark_ms
    FROM attempt_records
    JOIN opened USING (user_id, start_ms)
    WHERE bookmark_action = 'Bookmark'
        AND url IS NOT NULL
        AND relevant
        AND user_made
        AND ts_ms >= open_ms
    GROUP BY ALL
)
SELECT
    study_id,
    count(*) AS attempts,
    count(query_ms) AS queried,
    count(open_ms) AS opened,
    count(bookmark_ms) AS bookmarked
FROM attempts
JOIN first_seen_study USING (user_id)
LEFT JOIN queried USING (user_id, start_ms)
LEFT JOIN opened USING (user_id, start_ms)
LEFT JOIN bookmarked USING (user_id, start_ms)
WHERE study_id IS NOT NULL
GROUP BY study_id
