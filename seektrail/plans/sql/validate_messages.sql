-- uses: checked_messages
SELECT topic, msg_partition, msg_offset, status
FROM checked_messages
