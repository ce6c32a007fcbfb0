-- uses: arrivals, causes
WITH changes AS (
    SELECT *
    FROM arrivals
    WHERE is_page AND visit_state IN ('PageEnter', 'PageExit')
    QUALIFY visit_state
        <> lag(visit_state, 1, 'PageExit') OVER (PARTITION BY user_id, url ORDER BY place)
),
stays AS (
    SELECT place, user_id, ts_ms - lag(ts_ms) OVER (PARTITION BY user_id, url ORDER BY place) AS ms
    FROM changes
    QUALIFY visit_state = 'PageExit' AND ms > 0
)
SELECT
    user_id,
    unnest(['pagestay', 'totalpagestay']) AS metric_type,
    unnest([ms, sum(ms) OVER (PARTITION BY user_id ORDER BY place)]) / 1000 AS metric_value,
    c.* EXCLUDE (place)
FROM stays
JOIN causes AS c USING (place)
