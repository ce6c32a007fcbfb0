-- uses: arrivals, first_seen_study_stream
WITH starts AS (
    SELECT *, lead(arrival_ms) OVER (PARTITION BY user_id ORDER BY place) AS next_ms
    FROM arrivals
    WHERE topic = 'visits'
        AND visit_state = 'PageEnter'
        AND (url = '/session/search' OR contains(url, 'search-result'))
    QUALIFY url = '/session/search'
),
ticks AS (
    SELECT
        user_id, ts_ms, arrival_ms, next_ms, topic, msg_partition, msg_offset,
        unnest(generate_series(ceil(ts_ms / 1000)::BIGINT * 1000, ts_ms + 300000, 1000)) AS emit_ms
    FROM starts
)
SELECT
    t.user_id,
    'firstquerytime' AS metric_type,
    (emit_ms - ts_ms) / 1000 AS metric_value,
    s.study_id,
    emit_ms,
    t.topic,
    msg_partition,
    msg_offset
FROM ticks AS t
LEFT JOIN first_seen_study_stream AS s ON s.user_id = t.user_id AND s.arrival_ms <= emit_ms
WHERE emit_ms >= t.arrival_ms AND (next_ms IS NULL OR emit_ms < next_ms)
