-- uses: arrivals
WITH silences AS (
    SELECT *, arrival_ms - lag(arrival_ms) OVER (PARTITION BY user_id ORDER BY place) AS silence_ms
    FROM arrivals
),
numbered AS (
    SELECT *, count(*) FILTER (silence_ms > 3600000) OVER (PARTITION BY user_id ORDER BY place) AS n
    FROM silences
)
SELECT
    user_id,
    min(arrival_ms) AS start_ms,
    max(arrival_ms) AS end_ms,
    count(*) AS messages,
    count(*) FILTER (topic = 'search_queries') AS queries,
    count(DISTINCT url) FILTER (is_page) AS pages
FROM numbered
GROUP BY user_id, n
