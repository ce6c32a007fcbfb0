-- uses: total_cover, relevant_bookmarks, search_precision, writing_time, total_page_stay
SELECT user_id, 'totalcover' AS metric_type, total_cover::DOUBLE AS metric_value FROM total_cover
UNION ALL SELECT user_id, 'bmrelevant', relevant_bookmarks FROM relevant_bookmarks
UNION ALL SELECT user_id, 'precision', search_precision FROM search_precision
UNION ALL SELECT user_id, 'writingtime', writing_time_s FROM writing_time
UNION ALL SELECT user_id, 'totalpagestay', total_page_stay_s FROM total_page_stay
