-- uses: checked_messages
SELECT msg_partition, msg_offset, user_id, study_id, url, ts_ms, arrival_ms, visit_state
FROM checked_messages
WHERE status = 'ok' AND topic = 'visits'
