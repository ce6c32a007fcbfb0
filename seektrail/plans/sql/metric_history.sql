-- uses: first_visits, bookmark_transitions, keystroke_gaps, page_stay
WITH added (user_id, metric_type, amount, unit, ts_ms, source_table, seq) AS (
    SELECT user_id, 'totalcover', 1, 1, ts_ms, 'visits', seq FROM first_visits
    UNION ALL
    SELECT user_id, 'bmrelevant', delta, 1, ts_ms, 'bookmarks', seq FROM bookmark_transitions
    UNION ALL
    SELECT user_id, 'writingtime', gap_ms, 1000, ts_ms, 'keystrokes', seq
    FROM keystroke_gaps
    WHERE gap_ms > 0
    UNION ALL
    SELECT user_id, 'totalpagestay', exit_ms - enter_ms, 1000, exit_ms, 'visits', seq FROM page_stay
),
totals AS (
    SELECT
        *,
        sum(amount) OVER (PARTITION BY user_id, metric_type ORDER BY ts_ms, seq) / unit AS total,
        sum(amount) FILTER (metric_type = 'bmrelevant') OVER in_order
            / sum(amount) FILTER (metric_type = 'totalcover') OVER in_order AS ratio
    FROM added
    WINDOW in_order AS (PARTITION BY user_id ORDER BY ts_ms, source_table, seq)
)
SELECT user_id, metric_type, total AS metric_value, ts_ms, source_table, seq
FROM totals
UNION ALL
SELECT user_id, 'precision', ratio, ts_ms, source_table, seq
FROM totals
WHERE metric_type IN ('totalcover', 'bmrelevant') AND ratio IS NOT NULL
