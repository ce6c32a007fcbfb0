-- uses: arrivals, causes
SELECT
    user_id,
    'ifquotes' AS metric_type,
    regexp_matches(query_text, '["'']')::DOUBLE AS metric_value,
    c.* EXCLUDE (place)
FROM arrivals AS a
JOIN causes AS c USING (place)
WHERE a.topic = 'search_queries'
