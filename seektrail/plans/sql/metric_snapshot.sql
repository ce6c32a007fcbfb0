-- uses: final_metrics, metric_stores, latest_user_activity, first_seen_study
SELECT store_name, user_id, metric_value AS number_value, NULL::VARCHAR AS text_value
FROM final_metrics
JOIN metric_stores USING (metric_type)
UNION ALL
SELECT 'last_keystroke_store', user_id, last_keystroke_ms, NULL
FROM latest_user_activity
WHERE last_keystroke_ms IS NOT NULL
UNION ALL
SELECT 'page_stay_store', user_id, last_stay_ms, NULL
FROM latest_user_activity
WHERE last_stay_ms IS NOT NULL
UNION ALL
SELECT 'metadata_store', user_id, NULL, study_id
FROM first_seen_study
