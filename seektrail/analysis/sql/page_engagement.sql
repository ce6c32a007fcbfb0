-- uses: first_visits, active_bookmarks, page_stay
SELECT
    url,
    count(visitor) AS visitors,
    count(keeper) AS keepers,
    count(stay_ms) AS stays,
    coalesce(sum(stay_ms), 0) / 1000 AS total_stay_s,
    median(stay_ms) / 1000 AS median_stay_s
FROM (
    SELECT url, user_id AS visitor FROM first_visits
    UNION ALL BY NAME SELECT url, user_id AS keeper FROM active_bookmarks
    UNION ALL BY NAME SELECT url, exit_ms - enter_ms AS stay_ms FROM page_stay
)
GROUP BY url
