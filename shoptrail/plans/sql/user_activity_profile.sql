WITH totals AS (
    SELECT user_id, count(DISTINCT session_id) AS sessions,
        count(DISTINCT action_time::DATE) AS active_days, max(action_time) AS last_seen,
        coalesce(sum(len(pay_product_ids)), 0)::BIGINT AS items_paid
    FROM valid_actions
    WHERE user_id IS NOT NULL
    GROUP BY user_id
), favourites AS (
    SELECT user_id, click_category_id AS top_category_id
    FROM valid_actions
    WHERE click_category_id IS NOT NULL
    GROUP BY user_id, click_category_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, click_category_id) = 1
)
SELECT *, (1 + 10 * (buyer_rank - 1) // count(*) OVER ())::INT AS buyer_decile
FROM (
    SELECT *, rank() OVER (ORDER BY items_paid DESC) AS buyer_rank
    FROM totals LEFT JOIN favourites USING (user_id)
)
