-- uses: typing_boundaries
SELECT user_id, count(*) AS boundaries, list(ts_ms ORDER BY ts_ms) AS boundary_times
FROM typing_boundaries
GROUP BY user_id
