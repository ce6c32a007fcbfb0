SELECT seq, user_id, ts_ms, url = '/session/search' AS is_start
FROM visits
WHERE user_id IS NOT NULL
    AND ts_ms IS NOT NULL
    AND visit_state = 'PageEnter'
    AND (url = '/session/search' OR contains(url, 'search-result'))
