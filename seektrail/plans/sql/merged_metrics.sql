-- uses: read_metrics
SELECT *
FROM read_metrics
WHERE topic IN ('totalcover', 'bmrelevant', 'precision', 'writingtime', 'pagestay')
