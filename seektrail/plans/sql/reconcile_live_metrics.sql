-- uses: arrivals, writing_time_stream, page_stay_stream
WITH live AS (
    SELECT user_id, metric_type, round(max(metric_value) * 1000)::BIGINT AS ms
    FROM (SELECT * FROM writing_time_stream UNION ALL SELECT * FROM page_stay_stream)
    WHERE metric_type <> 'pagestay'
    GROUP BY ALL
),
presses AS (
    SELECT *, lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, place) AS previous_ms
    FROM arrivals
    WHERE topic = 'keystrokes' AND contains(url, 'search')
),
changes AS (
    SELECT *
    FROM arrivals
    WHERE is_page AND visit_state IN ('PageEnter', 'PageExit')
    QUALIFY visit_state
        <> lag(visit_state, 1, 'PageExit') OVER (PARTITION BY user_id, url ORDER BY ts_ms, place)
),
durations AS (
    SELECT k.user_id, 'writingtime' AS metric_type, k.ts_ms - k.previous_ms AS ms
    FROM presses AS k
    ANTI JOIN (SELECT * FROM arrivals WHERE is_page OR topic = 'search_queries') AS b
        ON b.user_id = k.user_id AND b.ts_ms >= k.previous_ms AND b.ts_ms < k.ts_ms
    UNION ALL
    SELECT
        user_id,
        'totalpagestay',
        ts_ms - lag(ts_ms) OVER (PARTITION BY user_id, url ORDER BY ts_ms, place)
    FROM changes
    QUALIFY visit_state = 'PageExit'
),
replayed AS (
    SELECT user_id, metric_type, sum(ms)::BIGINT AS ms FROM durations WHERE ms > 0 GROUP BY ALL
)
SELECT
    user_id,
    metric_type,
    live.ms / 1000 AS live_s,
    replayed.ms / 1000 AS replayed_s,
    coalesce(replayed.ms, 0) - coalesce(live.ms, 0) AS correction_ms,
    CASE
        WHEN replayed.ms IS NULL THEN 'live_only'
        WHEN live.ms IS NULL THEN 'replay_only'
        WHEN correction_ms = 0 THEN 'equal'
        ELSE 'differs'
    END AS status
FROM live
FULL JOIN replayed USING (user_id, metric_type)
