-- uses: search_starts
WITH seconds AS (
    SELECT
        *,
        unnest(generate_series(ceil(start_ms / 1000)::BIGINT * 1000, start_ms + 300000, 1000))
            AS ts_ms
    FROM search_starts
)
SELECT seq, user_id, ts_ms, (ts_ms - start_ms) / 1000 AS metric_value
FROM seconds
WHERE next_ms IS NULL OR ts_ms < next_ms
