SELECT seq, user_id, study_id, url, ts_ms, bookmark_action
FROM bookmarks
WHERE user_id IS NOT NULL AND relevant AND user_made
