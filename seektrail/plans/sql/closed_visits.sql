-- uses: visit_state_changes
SELECT
    seq,
    user_id,
    url,
    lag(ts_ms) OVER (PARTITION BY user_id, url ORDER BY ts_ms, seq) AS enter_ms,
    ts_ms AS exit_ms
FROM visit_state_changes
QUALIFY visit_state = 'PageExit'
