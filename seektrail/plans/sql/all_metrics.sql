-- uses: metric_history, if_quotes, challenge_started, first_query_time, page_stay, first_seen_study
WITH updates AS (
    SELECT * FROM metric_history
    UNION ALL
    SELECT user_id, 'ifquotes', metric_value, ts_ms, 'search_queries', seq FROM if_quotes
    UNION ALL
    SELECT user_id, 'challengestarted', 1, ts_ms, 'app_events', seq FROM challenge_started
    UNION ALL
    SELECT user_id, 'firstquerytime', metric_value, ts_ms, 'visits', seq FROM first_query_time
    UNION ALL
    SELECT user_id, 'pagestay', stay_s, exit_ms, 'visits', seq FROM page_stay
)
SELECT u.user_id, metric_type, metric_value, s.study_id, ts_ms, u.source_table, seq
FROM updates AS u
LEFT JOIN first_seen_study AS s ON s.user_id = u.user_id AND s.first_ms <= u.ts_ms
