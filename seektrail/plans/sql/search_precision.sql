-- uses: relevant_bookmarks, total_cover
SELECT *, b.relevant_bookmarks / c.total_cover AS search_precision
FROM relevant_bookmarks AS b
JOIN total_cover AS c USING (user_id)
