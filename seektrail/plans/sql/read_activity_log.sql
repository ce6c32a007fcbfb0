-- uses: validate_messages
WITH stopped AS (
    SELECT
        *,
        min(msg_offset) FILTER (status <> 'ok') OVER (PARTITION BY topic, msg_partition) AS stop
    FROM validate_messages
)
SELECT
    topic,
    msg_partition,
    count(*) AS messages,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    min(stop) AS stop_offset,
    min(status) FILTER (msg_offset = stop) AS stop_status,
    count(*) FILTER (stop IS NULL OR msg_offset < stop) AS readable
FROM stopped
GROUP BY topic, msg_partition
