-- uses: keystroke_gaps, page_stay
SELECT
    user_id,
    'writingtime' AS metric_type,
    gap_ms / 1000 AS duration_s,
    ts_ms,
    'keystrokes' AS source_table,
    seq
FROM keystroke_gaps
WHERE gap_ms > 0
UNION ALL
SELECT user_id, 'pagestay', stay_s, exit_ms, 'visits', seq
FROM page_stay
