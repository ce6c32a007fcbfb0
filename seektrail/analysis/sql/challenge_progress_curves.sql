-- uses: attempts, attempt_records, attempt_increments, first_seen_study
WITH minutes AS (
    SELECT
        s.study_id,
        (ts_ms - start_ms) // 60000 AS minute,
        count(DISTINCT (user_id, start_ms)) AS active_attempts
    FROM attempt_records
    JOIN first_seen_study AS s USING (user_id)
    GROUP BY ALL
),
so_far AS (
    SELECT
        m.*,
        a.user_id,
        a.start_ms,
        sum(if(metric_type = 'totalcover', amount, 0)) AS cover,
        sum(if(metric_type = 'bmrelevant', amount, 0)) AS marks,
        sum(if(metric_type = 'writingtime', amount, 0)) AS writing_ms,
        sum(if(metric_type = 'totalpagestay', amount, 0)) AS stay_ms
    FROM attempts AS a
    JOIN first_seen_study AS s USING (user_id)
    JOIN minutes AS m ON m.study_id = s.study_id
    LEFT JOIN attempt_increments AS i
        ON i.user_id = a.user_id
        AND i.start_ms = a.start_ms
        AND (i.ts_ms - i.start_ms) // 60000 <= m.minute
    GROUP BY ALL
)
SELECT
    study_id,
    minute,
    count(*) AS attempts,
    active_attempts,
    avg(cover) AS mean_cover,
    avg(marks) AS mean_bookmarks,
    avg(if(cover = 0, 0, marks / cover)) AS mean_precision,
    avg(writing_ms) / 1000 AS mean_writing_s,
    avg(stay_ms) / 1000 AS mean_stay_s
FROM so_far
GROUP BY ALL
