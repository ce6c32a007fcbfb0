SELECT *
FROM (
    SELECT 'visits' AS source_table, * FROM visits
    UNION ALL BY NAME SELECT 'bookmarks' AS source_table, * FROM bookmarks
    UNION ALL BY NAME SELECT 'keystrokes' AS source_table, * FROM keystrokes
    UNION ALL BY NAME SELECT 'search_queries' AS source_table, * FROM search_queries
    UNION ALL BY NAME SELECT 'app_events' AS source_table, * FROM app_events
)
WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL
