-- uses: search_starts
SELECT
    seq,
    user_id,
    start_ms,
    if(next_ms - start_ms <= 300000, if(restarted, 'restarted', 'results'), 'timeout') AS outcome,
    if(next_ms - start_ms <= 300000, (next_ms - start_ms) / 1000, NULL) AS wait_s
FROM search_starts
