WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n
    FROM (
        SELECT DISTINCT user_id, product_id
        FROM product_events
        WHERE kind = 'click' AND user_id IS NOT NULL
    )
    QUALIFY n >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_products,
    count(*) / (a.n + b.n - count(*)) AS similarity
FROM sets a JOIN sets b ON a.product_id = b.product_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.n, b.n
HAVING similarity >= 0.5
