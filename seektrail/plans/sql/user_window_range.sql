-- uses: cover_per_minute
SELECT request_id, window_start_ms, user_id || '@' || window_start_ms AS window_label, new_pages
FROM state_requests
JOIN cover_per_minute ON user_id = lookup_key AND window_start_ms BETWEEN from_ms AND to_ms
WHERE store_name = 'totalcover-store-windowed'
