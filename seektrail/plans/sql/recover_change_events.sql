WITH texts AS (
    SELECT DISTINCT *, try(decode(msg_value)) AS body FROM activity_messages WHERE topic = 'visits'
),
documents AS (
    SELECT *, if(json_valid(body), body, NULL) AS document FROM texts
),
changes AS (
    SELECT *, if(json_valid(document ->> '$.payload'), document ->> '$.payload', NULL) AS change
    FROM documents
    WHERE json_type(document, '$.payload') = 'VARCHAR'
)
SELECT
    msg_partition,
    msg_offset,
    coalesce(decode(msg_key), change ->> '$.fullDocument.username') AS user_id,
    change ->> '$.fullDocument.url' AS url,
    change ->> '$.fullDocument.state' AS visit_state,
    trunc((change ->> '$.fullDocument.localTimestamp')::DOUBLE)::BIGINT AS ts_ms
FROM changes
WHERE (change ->> '$.operationType') = 'insert'
    AND json_type(change, '$.fullDocument.localTimestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND user_id IS NOT NULL
    AND url IS NOT NULL
    AND visit_state IS NOT NULL
