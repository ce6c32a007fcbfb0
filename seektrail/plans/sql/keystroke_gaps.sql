-- uses: search_keystrokes, typing_boundaries
WITH placed AS (
    SELECT
        k.seq,
        k.user_id,
        k.ts_ms,
        lag(k.ts_ms) OVER (PARTITION BY k.user_id ORDER BY k.ts_ms, k.seq) AS previous_ms,
        b.ts_ms AS boundary_ms
    FROM search_keystrokes AS k
    ASOF LEFT JOIN typing_boundaries AS b ON k.user_id = b.user_id AND k.ts_ms > b.ts_ms
)
SELECT *, if(previous_ms IS NULL OR boundary_ms >= previous_ms, 0, ts_ms - previous_ms) AS gap_ms
FROM placed
