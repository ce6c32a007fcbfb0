-- uses: page_visits
SELECT 'search_queries' AS source_table, seq, user_id, ts_ms
FROM search_queries
WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL
UNION ALL
SELECT 'visits', seq, user_id, ts_ms
FROM page_visits
