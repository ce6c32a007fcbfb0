-- uses: usable_records
WITH judged AS (
    SELECT
        source_table,
        epoch_ms(epoch_us(msg_ts) // 1000)::DATE AS arrival_date,
        epoch_us(msg_ts) // 1000 - ts_ms AS delay_ms,
        ts_ms < max(ts_ms) OVER (PARTITION BY source_table, user_id ORDER BY seq) AS overtaken,
        seq > min(seq) OVER (
            PARTITION BY
                source_table, user_id, study_id, url, ts_ms,
                visit_state, key_code, query_text, event_type, event_source
        ) AS repeated
    FROM usable_records
    WHERE source_table <> 'bookmarks'
)
SELECT
    source_table,
    arrival_date,
    count(*) AS records,
    count(*) FILTER (delay_ms < 0) AS ahead,
    count(*) FILTER (delay_ms > 600000) AS late,
    count(*) FILTER (overtaken) AS out_of_order,
    count(*) FILTER (repeated) AS resent,
    max(delay_ms) AS max_delay_ms
FROM judged
GROUP BY source_table, arrival_date
