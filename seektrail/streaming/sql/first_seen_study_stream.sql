-- uses: arrivals
SELECT user_id, study_id, arrival_ms, topic
FROM arrivals
WHERE topic <> 'visits' OR is_page
QUALIFY place = min(place) OVER (PARTITION BY user_id)
