-- uses: final_metrics, first_seen_study
SELECT user_id, metric_type, metric_value, study_id
FROM final_metrics
LEFT JOIN first_seen_study USING (user_id)
