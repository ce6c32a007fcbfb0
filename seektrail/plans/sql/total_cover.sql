-- uses: page_visits
SELECT user_id, count(DISTINCT url) AS total_cover
FROM page_visits
GROUP BY user_id
