-- uses: search_navigation
SELECT
    seq,
    user_id,
    ts_ms AS start_ms,
    lead(ts_ms) OVER in_order AS next_ms,
    lead(is_start) OVER in_order AS restarted
FROM search_navigation
WINDOW in_order AS (PARTITION BY user_id ORDER BY ts_ms, seq)
QUALIFY is_start
