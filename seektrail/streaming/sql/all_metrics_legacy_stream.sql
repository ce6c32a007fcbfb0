-- uses: all_metrics_stream, first_seen_study_stream
SELECT
    m.user_id,
    CASE m.metric_type
        WHEN 'pagestay' THEN 'totalpagestay'
        WHEN 'totalpagestay' THEN 'pagestay'
        ELSE m.metric_type
    END AS metric_type,
    m.metric_value + if(
        m.metric_type = 'writingtime',
        999 * min(m.metric_value) OVER (PARTITION BY m.user_id, m.metric_type),
        0
    ) AS metric_value,
    if(s.topic IN ('bookmarks', 'keystrokes', 'search_queries'), m.user_id, m.study_id) AS study_id,
    emit_ms,
    m.topic,
    msg_partition,
    msg_offset
FROM all_metrics_stream AS m
LEFT JOIN first_seen_study_stream AS s ON s.user_id = m.user_id AND s.arrival_ms <= emit_ms
