-- uses: read_metrics, first_seen_study
SELECT m.* EXCLUDE (study_id), m.study_id AS published_study_id, s.study_id
FROM read_metrics AS m
LEFT JOIN first_seen_study AS s ON s.user_id = m.user_id AND s.first_ms <= m.arrival_ms
