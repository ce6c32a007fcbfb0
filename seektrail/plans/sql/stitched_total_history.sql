-- uses: read_metrics
WITH updates AS (
    SELECT *, row_number() OVER (ORDER BY msg_ts, topic, msg_partition, msg_offset) AS place
    FROM read_metrics
    JOIN (SELECT DISTINCT topic, msg_partition, msg_offset, msg_ts FROM metric_messages)
        USING (topic, msg_partition, msg_offset)
    WHERE metric_type IN ('totalcover', 'writingtime', 'totalpagestay')
),
steps AS (
    SELECT *, lag(metric_value) OVER (PARTITION BY user_id, metric_type ORDER BY place) AS earlier
    FROM updates
)
SELECT
    topic,
    msg_partition,
    msg_offset,
    user_id,
    metric_type,
    arrival_ms,
    count(*) FILTER (earlier IS NULL OR metric_value < earlier) OVER so_far AS life,
    metric_value,
    sum(if(metric_value < earlier, earlier, 0)) OVER so_far + metric_value AS overall_value
FROM steps
WINDOW so_far AS (PARTITION BY user_id, metric_type ORDER BY place)
