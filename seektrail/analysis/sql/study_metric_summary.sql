-- uses: metric_records
SELECT
    scope,
    study_id,
    metric_type,
    count(*) AS users,
    avg(metric_value) AS mean_value,
    stddev_samp(metric_value) AS stddev_value,
    min(metric_value) AS min_value,
    median(metric_value) AS median_value,
    max(metric_value) AS max_value
FROM (
    SELECT 'study' AS scope, study_id, metric_type, metric_value
    FROM metric_records
    WHERE study_id IS NOT NULL
    UNION ALL
    SELECT 'all', '', metric_type, metric_value
    FROM metric_records
)
GROUP BY scope, study_id, metric_type
