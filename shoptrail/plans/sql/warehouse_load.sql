SELECT table_name, load_date, count(*) FILTER (is_valid) AS stored_rows,
    count(*) FILTER (NOT is_valid) AS rejected_rows
FROM (
    SELECT 'user_visit_action' AS table_name, action_date AS load_date, is_valid FROM typed_actions
    UNION ALL
    SELECT 'user_info', make_timestamp(epoch_us(loaded_at))::DATE, true FROM user_info
    UNION ALL
    SELECT 'product_info', make_timestamp(epoch_us(loaded_at))::DATE, true FROM product_info
)
GROUP BY ALL
