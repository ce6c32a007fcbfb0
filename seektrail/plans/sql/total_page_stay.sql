-- uses: page_stay
SELECT user_id, count(*) AS stays, sum(exit_ms - enter_ms) / 1000 AS total_page_stay_s
FROM page_stay
GROUP BY user_id
