-- uses: total_cover_stream, relevant_bookmarks_stream, search_precision_stream, writing_time_stream
-- uses: page_stay_stream, if_quotes_stream, first_query_time_stream, challenge_started_stream
SELECT * FROM total_cover_stream
UNION ALL SELECT * FROM relevant_bookmarks_stream
UNION ALL SELECT * FROM search_precision_stream
UNION ALL SELECT * FROM writing_time_stream
UNION ALL SELECT * FROM page_stay_stream
UNION ALL SELECT * FROM if_quotes_stream
UNION ALL SELECT * FROM first_query_time_stream
UNION ALL SELECT * FROM challenge_started_stream
