-- uses: arrivals
WITH windowed AS (
    SELECT *, (arrival_ms // 60000 - unnest(range(5))) * 60000 AS window_start_ms
    FROM arrivals
    WHERE study_id IS NOT NULL
)
SELECT
    study_id,
    window_start_ms,
    count(DISTINCT user_id) AS users,
    count(*) AS messages,
    count(*) FILTER (topic = 'search_queries') AS queries
FROM windowed
GROUP BY study_id, window_start_ms
