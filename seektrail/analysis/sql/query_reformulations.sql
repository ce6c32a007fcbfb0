-- uses: query_terms
WITH paired AS (
    SELECT
        seq,
        user_id,
        terms,
        ts_ms - lag(ts_ms) OVER in_order <= 3600000 AS recent,
        lag(seq) OVER in_order AS earlier_seq,
        lag(terms) OVER in_order AS earlier
    FROM query_terms
    WHERE len(terms) > 0
    WINDOW in_order AS (PARTITION BY user_id ORDER BY ts_ms, seq)
)
SELECT
    seq,
    user_id,
    if(recent, earlier_seq, NULL) AS previous_seq,
    CASE
        WHEN previous_seq IS NULL THEN 'first'
        WHEN list_sort(terms) = list_sort(earlier) THEN 'repeat'
        WHEN list_has_all(terms, earlier) THEN 'narrowed'
        WHEN list_has_all(earlier, terms) THEN 'widened'
        WHEN list_has_any(earlier, terms) THEN 'changed'
        ELSE 'new'
    END AS kind,
    if(recent, len(list_intersect(terms, earlier)) / list_unique(terms || earlier), NULL)
        AS similarity
FROM paired
