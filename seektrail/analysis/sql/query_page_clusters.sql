-- uses: query_terms, bookmark_transitions
WITH RECURSIVE credited AS (
    SELECT array_to_string(list_sort(terms), ' ') AS query_key, url, b.ts_ms - q.ts_ms AS age_ms
    FROM bookmark_transitions AS b
    JOIN query_terms AS q ON q.user_id = b.user_id AND q.ts_ms <= b.ts_ms
    WHERE delta = 1
    QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY q.ts_ms DESC, q.seq DESC) = 1
),
links AS (
    SELECT DISTINCT query_key, url FROM credited WHERE age_ms < 3600000 AND query_key <> ''
),
reached AS (
    SELECT query_key, url FROM links
    UNION
    SELECT r.query_key, onward.url
    FROM reached AS r
    JOIN links AS back ON back.url = r.url
    JOIN links AS onward ON onward.query_key = back.query_key
)
SELECT
    r.query_key,
    min(l.query_key) AS cluster_key,
    count(DISTINCT l.query_key) AS cluster_queries,
    count(DISTINCT url) AS cluster_pages
FROM reached AS r
JOIN links AS l USING (url)
GROUP BY r.query_key
