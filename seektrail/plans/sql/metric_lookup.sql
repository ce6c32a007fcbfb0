-- uses: metric_snapshot, metric_stores
SELECT
    request_id,
    r.store_name,
    lookup_key,
    CASE
        WHEN s.user_id IS NOT NULL THEN 'found'
        WHEN r.store_name IN (SELECT store_name FROM metric_stores)
            OR r.store_name IN ('last_keystroke_store', 'page_stay_store', 'metadata_store')
            THEN 'missing'
        ELSE 'unknown_store'
    END AS status,
    number_value,
    text_value
FROM state_requests AS r
LEFT JOIN metric_snapshot AS s ON s.store_name = r.store_name AND s.user_id = r.lookup_key
WHERE from_ms IS NULL AND to_ms IS NULL
