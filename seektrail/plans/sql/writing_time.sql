-- uses: keystroke_gaps
SELECT user_id, sum(gap_ms) / 1000 AS writing_time_s
FROM keystroke_gaps
WHERE gap_ms > 0
GROUP BY user_id
