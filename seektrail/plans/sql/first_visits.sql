-- uses: page_visits
SELECT user_id, url, seq, study_id, ts_ms, visit_state
FROM page_visits
QUALIFY row_number() OVER (PARTITION BY user_id, url ORDER BY ts_ms, seq) = 1
