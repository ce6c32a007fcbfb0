-- uses: cover_per_minute
SELECT * FROM cover_per_minute
