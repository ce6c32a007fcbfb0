-- uses: attempt_records, attempt_increments, challenge_metrics
WITH RECURSIVE alphabet (letter, name) AS (
    VALUES ('q', 'query'), ('p', 'page'), ('b', 'bookmark'), ('u', 'unbookmark')
),
patterns AS (
    SELECT name AS pattern, '%' || letter || '%' AS shape, 1 AS size FROM alphabet
    UNION ALL
    SELECT pattern || '>' || name, shape || letter || '%', size + 1
    FROM patterns, alphabet
    WHERE size < 5
),
actions AS (
    SELECT user_id, start_ms, ts_ms, source_table, seq, 'q' AS letter
    FROM attempt_records
    WHERE source_table = 'search_queries'
    UNION ALL
    SELECT
        user_id, start_ms, ts_ms, source_table, seq,
        if(metric_type = 'totalcover', 'p', if(amount > 0, 'b', 'u'))
    FROM attempt_increments
    WHERE metric_type IN ('totalcover', 'bmrelevant')
),
words AS (
    SELECT user_id, start_ms, string_agg(letter, '' ORDER BY ts_ms, source_table, seq) AS word
    FROM actions
    GROUP BY ALL
)
SELECT
    pattern,
    count(*) AS attempts,
    count(*) / (SELECT count(*) FROM challenge_metrics) AS support,
    avg((relevant_bookmarks > 0)::INT) AS success_share
FROM words
JOIN challenge_metrics USING (user_id, start_ms)
JOIN patterns ON word LIKE shape
WHERE size >= 2
GROUP BY pattern
HAVING 100 * count(*) >= 5 * (SELECT count(*) FROM challenge_metrics)
