-- uses: arrivals
SELECT place, user_id, url, if(bookmark_action = 'Bookmark', 1, -1) AS delta
FROM arrivals
WHERE topic = 'bookmarks'
    AND relevant
    AND user_made
    AND bookmark_action IN ('Bookmark', 'Unbookmark')
