-- uses: stitched_total_history
WITH lives AS (
    SELECT
        user_id,
        metric_type,
        life,
        min(arrival_ms) AS since_ms,
        last(metric_value ORDER BY msg_ts, topic, msg_partition, msg_offset) AS last_value
    FROM stitched_total_history
    JOIN metric_messages USING (topic, msg_partition, msg_offset)
    GROUP BY ALL
)
SELECT
    user_id,
    metric_type,
    count(*) AS lives,
    sum(last_value) AS overall_value,
    arg_max(last_value, life) AS current_value,
    arg_max(since_ms, life) AS current_since_ms
FROM lives
GROUP BY ALL
