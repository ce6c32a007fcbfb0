-- uses: live_counts, causes
SELECT user_id, 'precision' AS metric_type, marks / cover AS metric_value, c.* EXCLUDE (place)
FROM live_counts
JOIN causes AS c USING (place)
WHERE marks IS NOT NULL AND cover IS NOT NULL
