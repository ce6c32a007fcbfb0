-- uses: closed_visits
SELECT *, (exit_ms - enter_ms) / 1000 AS stay_s
FROM closed_visits
WHERE exit_ms > enter_ms
