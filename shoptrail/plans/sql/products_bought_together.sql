WITH baskets AS MATERIALIZED (
    SELECT row_number() OVER () AS basket, list_distinct(order_product_ids) AS ids
    FROM valid_actions
    WHERE order_product_ids IS NOT NULL
), items AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS n
    FROM (SELECT basket, unnest(ids) AS product FROM baskets)
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_baskets,
    a.n AS baskets_a, b.n AS baskets_b,
    count(*) * (SELECT count(*) FROM baskets) / (a.n * b.n) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.n, b.n
HAVING count(*) >= 3
