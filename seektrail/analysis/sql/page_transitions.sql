-- uses: page_visits
WITH steps AS (
    SELECT
        user_id,
        lag(url) OVER in_order AS from_url,
        url AS to_url,
        ts_ms - lag(ts_ms) OVER in_order AS apart_ms
    FROM page_visits
    WHERE visit_state = 'PageEnter'
    WINDOW in_order AS (PARTITION BY user_id ORDER BY ts_ms, seq)
)
SELECT from_url, to_url, count(*) AS moves, count(DISTINCT user_id) AS users
FROM steps
WHERE from_url <> to_url AND apart_ms <= 3600000
GROUP BY from_url, to_url
