-- uses: checked_messages
SELECT
    topic,
    epoch_ms(arrival_ms)::DATE AS arrival_date,
    count(*) FILTER (status = 'ok') AS accepted,
    count(*) FILTER (status <> 'ok') AS rejected,
    count(DISTINCT user_id) FILTER (status = 'ok') AS users
FROM checked_messages
GROUP BY ALL
