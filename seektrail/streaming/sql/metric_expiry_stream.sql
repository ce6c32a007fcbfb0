-- uses: merged_metrics
SELECT
    user_id,
    metric_type,
    ((arrival_ms + 3600000) // 18000000 + 1) * 18000000 AS expired_ms,
    arrival_ms AS last_update_ms
FROM merged_metrics
QUALIFY coalesce(
    lead(arrival_ms) OVER (PARTITION BY user_id, metric_type ORDER BY arrival_ms) >= expired_ms,
    true
)
