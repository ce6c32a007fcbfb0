-- uses: visit_state_changes
SELECT user_id, url, seq, ts_ms AS enter_ms
FROM visit_state_changes
QUALIFY visit_state = 'PageEnter'
    AND lead(seq) OVER (PARTITION BY user_id, url ORDER BY ts_ms, seq) IS NULL
