SELECT city_id,
    row_number() OVER (PARTITION BY city_id ORDER BY click_count DESC, product_id)::INT AS rank_no,
    product_id, click_count, product_name, product_status
FROM (
    SELECT city_id, click_product_id AS product_id, count(*) AS click_count
    FROM valid_actions
    WHERE city_id IS NOT NULL AND click_product_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN current_products USING (product_id)
QUALIFY rank_no <= 3
