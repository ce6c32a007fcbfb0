-- uses: first_visits, active_bookmarks, open_page_visits, search_starts, typing_boundaries
-- uses: metric_history, bookmark_transitions, usable_records
SELECT 'dedup_store' AS store_name, user_id, 'visits' AS kind, url, ts_ms AS time_ms
FROM first_visits
UNION ALL
SELECT 'dedup_store', user_id, 'bookmarks', url, since_ms
FROM active_bookmarks
UNION ALL
SELECT 'page_sequence_store', user_id, 'visits', url, enter_ms
FROM open_page_visits
UNION ALL
SELECT 'first_page_store', user_id, 'visits', NULL, start_ms
FROM search_starts
WHERE next_ms IS NULL
    AND start_ms >= (SELECT epoch_us(max(msg_ts)) // 1000 - 300000 FROM usable_records)
UNION ALL
SELECT 'reference_time_store', user_id, source_table, NULL, ts_ms
FROM typing_boundaries
UNION ALL
SELECT 'ttl_store', user_id, replace(metric_type, 'totalpagestay', 'pagestay'), NULL, max(ts_ms)
FROM metric_history
GROUP BY user_id, metric_type
UNION ALL
SELECT 'ttl_store', user_id, 'visits', url, ts_ms
FROM first_visits
UNION ALL
SELECT 'ttl_store', user_id, 'bookmarks', url, max(ts_ms)
FROM bookmark_transitions
WHERE delta = 1
GROUP BY user_id, url
