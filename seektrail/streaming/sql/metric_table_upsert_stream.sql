-- uses: read_metrics
SELECT user_id, metric_type, metric_value, study_id, arrival_ms AS updated_ms
FROM read_metrics
JOIN metric_messages USING (topic, msg_partition, msg_offset)
QUALIFY row_number() OVER (
    PARTITION BY user_id, metric_type
    ORDER BY msg_ts DESC, topic DESC, msg_partition DESC, msg_offset DESC
) = 1
