-- uses: challenge_started
SELECT user_id, ts_ms AS start_ms, lead(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) AS end_ms
FROM (SELECT DISTINCT user_id, ts_ms FROM challenge_started)
