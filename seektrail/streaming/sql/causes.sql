-- uses: arrivals, first_seen_study_stream
SELECT place, s.study_id, a.arrival_ms AS emit_ms, a.topic, msg_partition, msg_offset
FROM arrivals AS a
JOIN first_seen_study_stream AS s USING (user_id)
