-- uses: distinct_records, client_clock_offsets
WITH moved AS (
    SELECT source_table, seq, r.user_id, url, ts_ms, coalesce(s.offset_ms, 0) AS offset_ms
    FROM distinct_records AS r
    LEFT JOIN client_clock_offsets AS s
        ON s.user_id = r.user_id
        AND ts_ms BETWEEN first_ms AND last_ms
        AND source_table <> 'bookmarks'
)
SELECT
    *,
    ts_ms + offset_ms AS aligned_ms,
    row_number() OVER (PARTITION BY user_id ORDER BY aligned_ms, source_table, seq) AS place
FROM moved
