-- uses: usable_records
SELECT * EXCLUDE (seq, msg_ts), min(seq) AS seq, arg_min(msg_ts, seq) AS msg_ts
FROM usable_records
GROUP BY ALL
