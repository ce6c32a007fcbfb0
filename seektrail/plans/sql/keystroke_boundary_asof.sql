-- uses: search_keystrokes, typing_boundaries
WITH last_of_instant AS (
    SELECT *
    FROM typing_boundaries
    QUALIFY row_number() OVER (PARTITION BY user_id, ts_ms ORDER BY source_table DESC, seq DESC) = 1
)
SELECT
    k.seq,
    k.user_id,
    k.ts_ms,
    b.ts_ms AS boundary_ms,
    b.source_table AS boundary_table,
    b.seq AS boundary_seq
FROM search_keystrokes AS k
ASOF LEFT JOIN last_of_instant AS b ON k.user_id = b.user_id AND k.ts_ms > b.ts_ms
