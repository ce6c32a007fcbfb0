-- uses: distinct_records
WITH paused AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) AS pause_ms
    FROM distinct_records
    WHERE source_table <> 'bookmarks'
),
seated AS (
    SELECT
        *,
        count(*) FILTER (pause_ms > 3600000) OVER (PARTITION BY user_id ORDER BY ts_ms) AS sitting
    FROM paused
)
SELECT
    user_id,
    min(ts_ms) AS first_ms,
    max(ts_ms) AS last_ms,
    count(*) AS records,
    list_sort(list(epoch_us(msg_ts) // 1000 - ts_ms))[(count(*) + 1) // 2] AS offset_ms
FROM seated
GROUP BY user_id, sitting
