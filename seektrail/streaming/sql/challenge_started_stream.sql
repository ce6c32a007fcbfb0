-- uses: arrivals, causes
SELECT user_id, 'challengestarted' AS metric_type, 1::DOUBLE AS metric_value, c.* EXCLUDE (place)
FROM arrivals AS a
JOIN causes AS c USING (place)
WHERE a.topic = 'app_events' AND event_type IN ('ChallengeStarted', 'FirstChallengeStarted')
