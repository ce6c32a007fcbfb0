-- uses: bookmark_transitions
SELECT user_id, url, max(ts_ms) AS since_ms
FROM bookmark_transitions
GROUP BY user_id, url
HAVING sum(delta) = 1
