-- uses: live_counts, causes
SELECT user_id, 'bmrelevant' AS metric_type, marks::DOUBLE AS metric_value, c.* EXCLUDE (place)
FROM live_counts
JOIN causes AS c USING (place)
WHERE delta IS NOT NULL
