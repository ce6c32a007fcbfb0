-- uses: activity_fields
SELECT
    *,
    CASE
        WHEN is_empty THEN 'empty'
        WHEN is_malformed THEN 'malformed'
        WHEN user_id IS NULL THEN 'no_user'
        WHEN ts_ms IS NULL
            OR topic = 'visits' AND (url IS NULL OR visit_state IS NULL)
            OR topic = 'bookmarks' AND (url IS NULL OR relevant IS NULL OR user_made IS NULL)
            OR topic = 'keystrokes' AND (url IS NULL OR key_code IS NULL)
            OR topic = 'search_queries' AND query_text IS NULL
            OR topic = 'app_events' AND event_type IS NULL
            THEN 'bad_field'
        ELSE 'ok'
    END AS status
FROM activity_fields
