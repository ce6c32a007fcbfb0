-- uses: live_counts, causes
SELECT user_id, 'totalcover' AS metric_type, cover::DOUBLE AS metric_value, c.* EXCLUDE (place)
FROM live_counts
JOIN causes AS c USING (place)
WHERE page IS NOT NULL
