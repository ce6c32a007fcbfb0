SELECT seq, user_id, study_id, url, ts_ms, visit_state
FROM visits
WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL AND contains(url, 'page')
