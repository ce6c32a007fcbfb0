-- uses: first_arrivals, toggle_arrivals
WITH changes AS (
    SELECT place, user_id, 1 AS page, NULL AS delta
    FROM first_arrivals
    UNION ALL
    SELECT place, user_id, NULL, delta
    FROM toggle_arrivals
    QUALIFY delta <> lag(delta, 1, -1) OVER (PARTITION BY user_id, url ORDER BY place)
)
SELECT *, sum(page) OVER so_far AS cover, sum(delta) OVER so_far AS marks
FROM changes
WINDOW so_far AS (PARTITION BY user_id ORDER BY place)
