WITH texts AS (
    SELECT DISTINCT *, try(decode(msg_value)) AS body FROM metric_messages
),
documents AS (
    SELECT *, if(json_valid(body), body, NULL) AS document FROM texts
)
SELECT
    topic,
    msg_partition,
    msg_offset,
    coalesce(decode(msg_key), document ->> '$.userId') AS user_id,
    document ->> '$.type' AS metric_type,
    (document ->> '$.value')::DOUBLE AS metric_value,
    document ->> '$.metadata.studyId' AS study_id,
    epoch_us(msg_ts) // 1000 AS arrival_ms
FROM documents
WHERE json_type(document, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND user_id IS NOT NULL
    AND metric_type IS NOT NULL
