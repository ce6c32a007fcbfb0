-- uses: bookmark_transitions, page_stay, first_visits
SELECT
    b.seq,
    b.user_id,
    b.url,
    b.ts_ms,
    CASE WHEN s.seq IS NOT NULL THEN 'reading' WHEN f.ts_ms <= b.ts_ms THEN 'seen' ELSE 'unseen' END
        AS context,
    (b.ts_ms - s.enter_ms) / 1000 AS read_s
FROM bookmark_transitions AS b
LEFT JOIN first_visits AS f ON f.user_id = b.user_id AND f.url = b.url
LEFT JOIN page_stay AS s
    ON s.user_id = b.user_id AND s.url = b.url AND s.enter_ms <= b.ts_ms AND b.ts_ms < s.exit_ms
WHERE b.delta = 1
