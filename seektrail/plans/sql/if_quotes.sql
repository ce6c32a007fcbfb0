SELECT seq, user_id, ts_ms, regexp_matches(query_text, '["'']')::DOUBLE AS metric_value
FROM search_queries
WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL AND query_text IS NOT NULL
