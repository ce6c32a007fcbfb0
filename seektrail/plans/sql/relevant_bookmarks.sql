-- uses: bookmark_transitions
SELECT user_id, sum(delta)::BIGINT AS relevant_bookmarks
FROM bookmark_transitions
GROUP BY user_id
