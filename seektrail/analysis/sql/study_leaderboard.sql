-- uses: search_precision, first_seen_study
SELECT
    study_id,
    row_number() OVER (
        PARTITION BY study_id ORDER BY p.search_precision DESC, p.relevant_bookmarks DESC, user_id
    )::INT AS place,
    user_id,
    p.search_precision,
    p.relevant_bookmarks,
    p.total_cover
FROM search_precision AS p
JOIN first_seen_study USING (user_id)
WHERE study_id IS NOT NULL
QUALIFY place <= 10
