-- uses: arrivals
SELECT
    v.msg_partition,
    v.msg_offset,
    v.user_id,
    v.url,
    v.arrival_ms,
    q.query_text,
    v.arrival_ms - q.arrival_ms AS since_query_ms
FROM arrivals AS v
LEFT JOIN arrivals AS q
    ON q.user_id = v.user_id
    AND q.topic = 'search_queries'
    AND q.arrival_ms <= v.arrival_ms
    AND q.arrival_ms > v.arrival_ms - 3600000
WHERE v.is_page AND v.visit_state = 'PageEnter'
QUALIFY row_number() OVER (PARTITION BY v.place ORDER BY q.place DESC) = 1
