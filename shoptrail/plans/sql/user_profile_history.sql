WITH changes AS (
    SELECT *
    FROM (
        SELECT DISTINCT user_id, age, professional, city, sex,
            make_timestamp(epoch_us(loaded_at)) AS valid_from
        FROM user_info
    )
    QUALIFY to_json((age, professional, city, sex)) IS DISTINCT FROM
        lag(to_json((age, professional, city, sex))) OVER (PARTITION BY user_id ORDER BY valid_from)
)
SELECT user_id, (row_number() OVER by_time)::INT AS version_no, age, professional, city, sex,
    valid_from, lead(valid_from) OVER by_time AS valid_to
FROM changes
WINDOW by_time AS (PARTITION BY user_id ORDER BY valid_from)
