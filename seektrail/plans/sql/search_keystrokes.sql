SELECT seq, user_id, study_id, url, ts_ms, key_code
FROM keystrokes
WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL AND contains(url, 'search')
