WITH RECURSIVE components AS (
    SELECT
        vec_id,
        generate_subscripts(embedding, 1) AS axis,
        floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
starts AS (
    SELECT vec_id, row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1 AS cluster
    FROM components
    WHERE axis = 1
    QUALIFY cluster < 8
),
centroids AS (
    SELECT 0 AS iteration, cluster, axis, x AS centre
    FROM starts
    JOIN components USING (vec_id)
    UNION ALL
    (
        WITH nearest AS (
            SELECT vec_id, cluster
            FROM components
            JOIN centroids USING (axis)
            GROUP BY vec_id, cluster
            QUALIFY 1 = row_number()
                OVER (PARTITION BY vec_id ORDER BY sum((x - centre) * (x - centre)), cluster)
        ),
        means AS (
            SELECT cluster, axis, floor(sum(x) / count(*))::BIGINT AS mean
            FROM nearest
            JOIN components USING (vec_id)
            GROUP BY ALL
        )
        SELECT iteration + 1, cluster, axis, coalesce(mean, centre)
        FROM centroids
        LEFT JOIN means USING (cluster, axis)
        WHERE iteration < 10
    )
),
assigned AS (
    SELECT
        vec_id,
        cluster::INT AS cluster,
        sum((x - centre) * (x - centre))::BIGINT AS distance,
        sha256(string_agg(centre::VARCHAR, ',' ORDER BY axis)) AS centroid_sha256
    FROM components
    JOIN centroids USING (axis)
    WHERE iteration = 10
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT
    vec_id,
    cluster,
    distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    centroid_sha256
FROM assigned
