SELECT
    seq,
    user_id,
    ts_ms,
    list_distinct(
        list_filter(regexp_split_to_array(lower(query_text), '[ \t\n\r"]+'), lambda t: t <> '')
    ) AS terms
FROM search_queries
WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL
