-- Every raw action with typed columns, is_valid and the raw row itself.
WITH split_lists AS (
    SELECT *, r AS raw_row,
        list_transform(
            [order_category_ids, order_product_ids, pay_category_ids, pay_product_ids],
            lambda text: list_filter(string_split(coalesce(text, ''), ','), lambda item: item <> '')
        ) AS item_lists
    FROM user_visit_action r
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(action_date, '\d{4}-\d{2}-\d{2}') AND action_date >= '0001'
            THEN try_cast(action_date AS DATE) END AS logged_on,
        CASE WHEN action_time >= '0001' AND regexp_full_match(
                action_time, '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
            THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS happened_at,
        list_transform(item_lists, lambda items: CASE
            WHEN len(list_filter(items, lambda item:
                NOT regexp_full_match(item, '\d+') OR try_cast(item AS BIGINT) IS NULL)) = 0
            THEN try_cast(items AS BIGINT[]) END) AS id_lists
    FROM split_lists
)
SELECT logged_on AS action_date,
    nullif(user_id, -1) AS user_id,
    nullif(session_id, '') AS session_id,
    nullif(page_id, -1) AS page_id,
    happened_at AS action_time,
    nullif(search_keyword, '') AS search_keyword,
    nullif(click_category_id, -1) AS click_category_id,
    nullif(click_product_id, -1) AS click_product_id,
    nullif(id_lists[1], []) AS order_category_ids,
    nullif(id_lists[2], []) AS order_product_ids,
    nullif(id_lists[3], []) AS pay_category_ids,
    nullif(id_lists[4], []) AS pay_product_ids,
    nullif(city_id, -1) AS city_id,
    logged_on IS NOT NULL AND happened_at IS NOT NULL AND coalesce(session_id, '') <> ''
        AND list_count(id_lists) = 4 AS is_valid,
    raw_row
FROM parsed
