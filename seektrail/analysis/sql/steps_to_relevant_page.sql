-- uses: page_transitions, active_bookmarks
WITH RECURSIVE reached (url, hops, nearest_url) USING KEY (url) AS (
    SELECT DISTINCT url, 0, url FROM active_bookmarks
    UNION ALL
    SELECT from_url, min(hops) + 1, min(nearest_url)
    FROM reached
    JOIN page_transitions ON to_url = url
    WHERE from_url NOT IN (SELECT url FROM recurring.reached)
    GROUP BY from_url
)
SELECT url, hops, nearest_url
FROM (SELECT from_url AS url FROM page_transitions UNION SELECT to_url FROM page_transitions)
LEFT JOIN reached USING (url)
