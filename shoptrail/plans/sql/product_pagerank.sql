WITH RECURSIVE moves AS (
    SELECT product_id AS source,
        lead(product_id) OVER (PARTITION BY session_id ORDER BY action_time, product_id) AS target
    FROM product_events
    WHERE kind = 'click'
), edges AS (
    SELECT source, target, count(*) / (sum(count(*)) OVER (PARTITION BY source))::DOUBLE AS share
    FROM moves
    WHERE source <> target
    GROUP BY source, target
), nodes AS (
    SELECT source AS product_id, source NOT IN (SELECT source FROM edges) AS is_dead_end,
        count(*) OVER () AS n
    FROM (SELECT DISTINCT source FROM moves)
), ranks AS (
    SELECT 0 AS step, product_id, is_dead_end, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, product_id, is_dead_end, n,
        0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(is_dead_end, score, 0)) OVER () / n)
    FROM ranks
    LEFT JOIN (
        SELECT target, sum(score * share) AS inflow
        FROM ranks JOIN edges ON source = product_id
        GROUP BY target
    ) ON target = product_id
    WHERE step < 20
)
SELECT product_id, score FROM ranks WHERE step = 20
