-- uses: page_visits
SELECT *
FROM page_visits
WHERE visit_state IN ('PageEnter', 'PageExit')
QUALIFY visit_state
    <> lag(visit_state, 1, 'PageExit') OVER (PARTITION BY user_id, url ORDER BY ts_ms, seq)
