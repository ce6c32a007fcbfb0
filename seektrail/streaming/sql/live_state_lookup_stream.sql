-- uses: arrivals, all_metrics_stream, first_seen_study_stream, metric_stores
WITH changes AS (
    SELECT *
    FROM arrivals
    WHERE is_page AND visit_state IN ('PageEnter', 'PageExit')
    QUALIFY visit_state
        <> lag(visit_state, 1, 'PageExit') OVER (PARTITION BY user_id, url ORDER BY place)
),
numbers AS (
    SELECT store_name, m.user_id, place, metric_value AS number_value
    FROM all_metrics_stream AS m
    JOIN metric_stores USING (metric_type)
    JOIN arrivals USING (topic, msg_partition, msg_offset)
    UNION ALL
    SELECT 'last_keystroke_store', user_id, place, ts_ms
    FROM arrivals
    WHERE topic = 'keystrokes' AND contains(url, 'search')
    UNION ALL
    SELECT
        'page_stay_store', user_id, place,
        ts_ms - lag(ts_ms) OVER (PARTITION BY user_id, url ORDER BY place)
    FROM changes
    QUALIFY visit_state = 'PageExit'
),
entries AS (
    SELECT store_name, user_id, arg_max(number_value, place) AS number_value, NULL AS text_value
    FROM numbers
    GROUP BY store_name, user_id
    UNION ALL
    SELECT 'metadata_store', user_id, NULL, study_id FROM first_seen_study_stream
)
SELECT
    request_id,
    r.store_name,
    lookup_key,
    CASE
        WHEN e.user_id IS NOT NULL THEN 'found'
        WHEN r.store_name IN (SELECT store_name FROM metric_stores)
            OR r.store_name IN ('last_keystroke_store', 'page_stay_store', 'metadata_store')
            THEN 'missing'
        ELSE 'unknown_store'
    END AS status,
    number_value,
    text_value
FROM state_requests AS r
LEFT JOIN entries AS e ON e.store_name = r.store_name AND e.user_id = r.lookup_key
WHERE from_ms IS NULL AND to_ms IS NULL
