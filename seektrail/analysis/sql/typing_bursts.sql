-- uses: keystroke_gaps
WITH numbered AS (
    SELECT
        g.*,
        key_code,
        count(*) FILTER (previous_ms IS NULL OR boundary_ms >= previous_ms)
            OVER (PARTITION BY g.user_id ORDER BY g.ts_ms, seq) AS burst
    FROM keystroke_gaps AS g
    JOIN keystrokes USING (seq)
)
SELECT
    user_id,
    first(seq ORDER BY ts_ms, seq) AS first_seq,
    min(ts_ms) AS start_ms,
    max(ts_ms) AS end_ms,
    count(*) AS presses,
    count(*) FILTER (key_code = 8) AS backspaces,
    sum(gap_ms) / 1000 AS duration_s,
    max(gap_ms) AS longest_pause_ms
FROM numbered
GROUP BY user_id, burst
