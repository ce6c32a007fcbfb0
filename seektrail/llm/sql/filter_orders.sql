WITH RECURSIVE texts AS (
    SELECT
        doc_id,
        coalesce(source, '') AS part,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT
        doc_id,
        part,
        if(len(words) < 200, 'A', '')
            || if(100 * len(list_distinct(words)) < 50 * len(words), 'B', '')
            || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', '')
            || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
            || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS failed
    FROM texts
),
kinds AS (
    SELECT
        part,
        failed,
        count(*) AS size,
        count(*) FILTER (quality = 1) AS good,
        count(*) FILTER (toxic = 1) AS toxic
    FROM judged
    LEFT JOIN labels USING (doc_id)
    GROUP BY ALL
),
orders (filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter
    FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters (letter)
    WHERE NOT contains(filter_order, letter)
),
verdicts AS (
    SELECT
        *,
        filter_order[step] AS letter,
        contains(failed, filter_order[step]) AS fails,
        translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM kinds, orders, generate_series(1, 5) AS steps (step)
    WHERE length(filter_order) = 5
)
SELECT
    part,
    filter_order,
    step::INT AS step,
    sum(if(NOT fails AND NOT gone, size, 0))::BIGINT AS kept,
    sum(if(fails AND NOT gone, size, 0))::BIGINT AS removed,
    sum(if(fails AND gone, size, 0))::BIGINT AS redundant,
    sum(if(failed = letter, size, 0))::BIGINT AS unique_fails,
    sum(if(fails AND NOT gone, good, 0))::BIGINT AS good_lost,
    sum(if(fails AND NOT gone, toxic, 0))::BIGINT AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
    letter AS "filter"
FROM verdicts
GROUP BY part, filter_order, step, letter
