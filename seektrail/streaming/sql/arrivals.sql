-- uses: checked_messages
SELECT
    *,
    row_number() OVER (ORDER BY msg_ts, topic, msg_partition, msg_offset) AS place,
    topic = 'visits' AND contains(url, 'page') AS is_page
FROM checked_messages
WHERE status = 'ok'
