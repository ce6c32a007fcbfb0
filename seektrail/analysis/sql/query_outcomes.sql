-- uses: page_visits, page_stay, bookmark_transitions
WITH spans AS (
    SELECT
        seq,
        user_id,
        ts_ms,
        least(ts_ms + 3600000, lead(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, seq))
            AS end_ms
    FROM search_queries
    WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT q.* EXCLUDE (end_ms), o.*, s.*, b.*, pages_opened = 0 AND bookmarks_added = 0 AS abandoned
FROM
    spans AS q,
    LATERAL (
        SELECT count(DISTINCT url) AS pages_opened, (min(v.ts_ms) - q.ts_ms) / 1000 AS first_open_s
        FROM page_visits AS v
        WHERE v.user_id = q.user_id
            AND visit_state = 'PageEnter'
            AND v.ts_ms >= q.ts_ms
            AND v.ts_ms < q.end_ms
    ) AS o,
    LATERAL (
        SELECT coalesce(sum(exit_ms - enter_ms), 0) / 1000 AS stay_s
        FROM page_stay AS p
        WHERE p.user_id = q.user_id AND enter_ms >= q.ts_ms AND enter_ms < q.end_ms
    ) AS s,
    LATERAL (
        SELECT count(*) AS bookmarks_added
        FROM bookmark_transitions AS t
        WHERE t.user_id = q.user_id AND delta = 1 AND t.ts_ms >= q.ts_ms AND t.ts_ms < q.end_ms
    ) AS b
