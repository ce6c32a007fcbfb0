-- uses: arrivals, causes
WITH presses AS (
    SELECT *, lag(ts_ms) OVER (PARTITION BY user_id ORDER BY place) AS previous_ms
    FROM arrivals
    WHERE topic = 'keystrokes' AND contains(url, 'search')
),
boundaries AS (
    SELECT place, user_id, ts_ms FROM arrivals WHERE topic = 'search_queries' OR is_page
),
gaps AS (
    SELECT k.place, k.user_id, k.ts_ms - k.previous_ms AS gap_ms
    FROM presses AS k
    LEFT JOIN boundaries AS b ON b.user_id = k.user_id AND b.place < k.place AND b.ts_ms < k.ts_ms
    WHERE k.previous_ms < k.ts_ms
    GROUP BY k.place, k.user_id, k.ts_ms, k.previous_ms
    HAVING coalesce(arg_max(b.ts_ms, b.place) < k.previous_ms, true)
)
SELECT
    user_id,
    'writingtime' AS metric_type,
    sum(gap_ms) OVER (PARTITION BY user_id ORDER BY place) / 1000 AS metric_value,
    c.* EXCLUDE (place)
FROM gaps
JOIN causes AS c USING (place)
