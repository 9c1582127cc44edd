WITH flagged AS (
    SELECT r AS raw_row, user_id, coalesce(session_id, '') = '' AS no_session,
        CASE WHEN regexp_full_match(action_date, '\d{4}-\d{2}-\d{2}') AND action_date >= '0001'
            THEN try_cast(action_date AS DATE) END AS logged_on,
        CASE WHEN action_time >= '0001' AND regexp_full_match(
                action_time, '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
            THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS happened_at,
        len(list_filter(
            string_split(concat_ws(
                ',', order_category_ids, order_product_ids, pay_category_ids, pay_product_ids
            ), ','),
            lambda item: item <> ''
                AND (NOT regexp_full_match(item, '\d+') OR try_cast(item AS BIGINT) IS NULL)
        )) > 0 AS bad_list
    FROM user_visit_action r
)
SELECT logged_on AS action_date,
    count(*) AS total_rows,
    count(*) FILTER (
        logged_on IS NOT NULL AND happened_at IS NOT NULL AND NOT no_session AND NOT bad_list
    ) AS valid_rows,
    count(*) FILTER (happened_at IS NULL) AS bad_time_rows,
    count(*) FILTER (no_session) AS no_session_rows,
    count(*) FILTER (bad_list) AS bad_list_rows,
    count(*) FILTER (user_id IS NULL OR user_id = -1) AS no_user_rows,
    count(*) FILTER (logged_on > happened_at::DATE) AS late_rows,
    count(*) - count(DISTINCT raw_row) AS repeated_rows
FROM flagged
GROUP BY logged_on
