-- uses: merged_metrics
SELECT
    user_id,
    metric_type,
    count(*) AS updates,
    max(arrival_ms) AS last_update_ms,
    ((max(arrival_ms) + 3600000) // 18000000 + 1) * 18000000 AS expires_ms
FROM merged_metrics
GROUP BY user_id, metric_type
