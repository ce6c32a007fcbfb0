-- uses: attempts, usable_records
SELECT r.*, a.start_ms, source_table = 'visits' AND contains(url, 'page') AS is_page
FROM usable_records AS r
ASOF JOIN attempts AS a ON r.user_id = a.user_id AND r.ts_ms >= a.start_ms
