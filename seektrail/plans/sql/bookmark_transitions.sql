-- uses: relevant_bookmark_actions
SELECT seq, user_id, url, ts_ms, if(bookmark_action = 'Bookmark', 1, -1) AS delta
FROM relevant_bookmark_actions
WHERE url IS NOT NULL AND bookmark_action IN ('Bookmark', 'Unbookmark')
QUALIFY bookmark_action
    <> lag(bookmark_action, 1, 'Unbookmark') OVER (PARTITION BY user_id, url ORDER BY ts_ms, seq)
