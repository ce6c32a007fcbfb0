SELECT seq, user_id, ts_ms, 1::DOUBLE AS metric_value
FROM app_events
WHERE user_id IS NOT NULL
    AND ts_ms IS NOT NULL
    AND event_type IN ('ChallengeStarted', 'FirstChallengeStarted')
