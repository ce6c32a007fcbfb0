-- uses: arrivals
SELECT place, user_id, url, arrival_ms
FROM arrivals
WHERE is_page
QUALIFY place = min(place) OVER (PARTITION BY user_id, url)
