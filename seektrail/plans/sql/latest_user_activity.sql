-- uses: search_keystrokes, closed_visits
WITH typed AS (
    SELECT user_id, max(ts_ms) AS last_keystroke_ms FROM search_keystrokes GROUP BY user_id
),
stayed AS (
    SELECT user_id, last(exit_ms - enter_ms ORDER BY exit_ms, seq) AS last_stay_ms
    FROM closed_visits
    GROUP BY user_id
)
SELECT user_id, last_keystroke_ms, last_stay_ms
FROM typed
FULL JOIN stayed USING (user_id)
