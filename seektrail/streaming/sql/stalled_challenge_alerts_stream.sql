-- uses: arrivals, challenge_started_stream, if_quotes_stream, total_cover_stream, live_counts
WITH attempts AS (
    SELECT DISTINCT user_id, emit_ms AS start_ms, emit_ms + 300000 AS alert_ms, study_id
    FROM challenge_started_stream
),
happenings AS (
    SELECT user_id, emit_ms, metric_type AS kind FROM challenge_started_stream
    UNION ALL SELECT user_id, emit_ms, metric_type FROM if_quotes_stream
    UNION ALL SELECT user_id, emit_ms, metric_type FROM total_cover_stream
    UNION ALL
    SELECT a.user_id, arrival_ms, 'bookmark'
    FROM live_counts
    JOIN arrivals AS a USING (place)
    WHERE delta = 1
)
SELECT
    a.*,
    count(*) FILTER (kind = 'ifquotes') AS queries,
    count(*) FILTER (kind = 'totalcover') AS new_pages
FROM attempts AS a
JOIN happenings AS h ON h.user_id = a.user_id AND emit_ms >= start_ms AND emit_ms < alert_ms
GROUP BY a.user_id, start_ms, alert_ms, study_id
HAVING NOT bool_or(kind = 'bookmark' OR kind = 'challengestarted' AND emit_ms > start_ms)
