-- uses: cover_per_minute
SELECT *
FROM cover_per_minute
WHERE window_start_ms BETWEEN 1741564800000 AND 1742774400000
