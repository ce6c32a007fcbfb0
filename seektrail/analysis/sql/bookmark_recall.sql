-- uses: bookmark_transitions, relevant_bookmarks, search_precision, first_seen_study
WITH pools AS (
    SELECT study_id, count(DISTINCT url) AS pool_size
    FROM bookmark_transitions
    JOIN first_seen_study USING (user_id)
    GROUP BY study_id
)
SELECT
    user_id,
    study_id,
    b.relevant_bookmarks,
    pool_size,
    b.relevant_bookmarks / pool_size AS recall,
    p.search_precision,
    CASE
        WHEN p.search_precision + recall = 0 THEN 0
        ELSE 2 * p.search_precision * recall / (p.search_precision + recall)
    END AS f_score
FROM relevant_bookmarks AS b
JOIN first_seen_study USING (user_id)
JOIN pools USING (study_id)
LEFT JOIN search_precision AS p USING (user_id)
