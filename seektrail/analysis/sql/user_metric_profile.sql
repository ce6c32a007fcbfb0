-- uses: usable_records, first_seen_study, total_cover, relevant_bookmarks, search_precision
-- uses: writing_time, total_page_stay, page_stay, if_quotes, search_waits, challenge_started
SELECT
    u.user_id,
    study_id,
    c.total_cover,
    b.relevant_bookmarks,
    p.search_precision,
    writing_time_s,
    total_page_stay_s,
    (SELECT avg(stay_s) FROM page_stay WHERE user_id = u.user_id) AS mean_page_stay_s,
    (SELECT avg(metric_value) FROM if_quotes WHERE user_id = u.user_id) AS quote_share,
    (SELECT avg(wait_s) FROM search_waits WHERE user_id = u.user_id AND outcome = 'results')
        AS mean_wait_s,
    (SELECT count(*) FROM challenge_started WHERE user_id = u.user_id) AS challenges
FROM (SELECT DISTINCT user_id FROM usable_records) AS u
LEFT JOIN first_seen_study USING (user_id)
LEFT JOIN total_cover AS c USING (user_id)
LEFT JOIN relevant_bookmarks AS b USING (user_id)
LEFT JOIN search_precision AS p USING (user_id)
LEFT JOIN writing_time USING (user_id)
LEFT JOIN total_page_stay USING (user_id)
