-- uses: usable_records
SELECT user_id, study_id, ts_ms AS first_ms, source_table
FROM usable_records
WHERE source_table <> 'visits' OR contains(url, 'page')
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, source_table, seq) = 1
