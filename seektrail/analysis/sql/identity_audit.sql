-- uses: checked_messages
SELECT
    user_id,
    count(*) AS messages,
    count(*) FILTER (decode(msg_key) <> claimed_user_id) AS mismatched,
    count(DISTINCT msg_partition) FILTER (msg_key IS NOT NULL) AS partition_count,
    count(DISTINCT study_id) AS study_count
FROM checked_messages
WHERE status = 'ok'
GROUP BY user_id
HAVING mismatched > 0 OR partition_count > 1 OR study_count > 1
