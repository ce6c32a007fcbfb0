WITH texts AS (
    SELECT DISTINCT *, try(decode(msg_value)) AS body
    FROM activity_messages
    WHERE topic IN ('visits', 'bookmarks', 'keystrokes', 'search_queries', 'app_events')
),
documents AS (
    SELECT *, if(json_valid(body), body, NULL) AS document FROM texts
),
unwrapped AS (
    SELECT
        *,
        json_exists(document, '$.payload') AS wrapped,
        if(wrapped, json_extract(document, '$.payload'), document::JSON) AS fields
    FROM documents
)
SELECT
    topic,
    msg_partition,
    msg_offset,
    msg_ts,
    msg_key,
    msg_value IS NULL AS is_empty,
    json_type(fields) IS DISTINCT FROM 'OBJECT' AS is_malformed,
    epoch_us(msg_ts) // 1000 AS arrival_ms,
    fields ->> '$.userId' AS claimed_user_id,
    coalesce(decode(msg_key), claimed_user_id) AS user_id,
    fields ->> '$.studyId' AS study_id,
    fields ->> '$.url' AS url,
    fields ->> '$.state' AS visit_state,
    fields ->> '$.action' AS bookmark_action,
    fields ->> '$.query' AS query_text,
    fields ->> '$.type' AS event_type,
    fields ->> '$.source' AS event_source,
    CASE
        WHEN json_type(fields, '$.relevant') = 'BOOLEAN' THEN (fields ->> '$.relevant')::BOOLEAN
    END AS relevant,
    CASE
        WHEN json_type(fields, '$.userMade') = 'BOOLEAN' THEN (fields ->> '$.userMade')::BOOLEAN
    END AS user_made,
    CASE
        WHEN json_type(fields, '$.keyCode') LIKE '%INT' THEN try_cast(fields ->> '$.keyCode' AS INT)
    END AS key_code,
    CASE
        WHEN topic = 'bookmarks' THEN arrival_ms
        WHEN wrapped AND json_type(fields, '$.localTimeStamp') LIKE '%INT'
            THEN try_cast(fields ->> '$.localTimeStamp' AS BIGINT)
        WHEN NOT wrapped AND json_type(fields, '$.localTimestamp') LIKE '%INT'
            THEN try_cast(fields ->> '$.localTimestamp' AS BIGINT)
        WHEN NOT wrapped AND json_type(fields, '$.localTimestamp') = 'DOUBLE'
            THEN try_cast(trunc((fields ->> '$.localTimestamp')::DOUBLE) AS BIGINT)
    END AS ts_ms
FROM unwrapped
