-- The tasks that keep the rules, with every list as its non-empty JSON items.
WITH objects AS (
    SELECT task_id, CASE WHEN json_valid(task_param) THEN task_param END AS body
    FROM analysis_tasks
), given AS (
    SELECT task_id, key, json_type(value) AS kind, value ->> '$' AS text,
        list_filter(
            CASE json_type(value)
                WHEN 'ARRAY' THEN json_extract(value, '$[*]')
                ELSE list_transform(string_split(value ->> '$', ','), lambda item: to_json(item))
            END,
            lambda item: coalesce(item ->> '$', '') <> '') AS items
    FROM (
        SELECT task_id, key, json_extract(body, '$.' || key) AS value
        FROM objects, unnest([
            'startDate', 'endDate', 'startAge', 'endAge', 'sex', 'professionals', 'cities',
            'keywords', 'categoryIds', 'targetPageFlow']) AS known(key)
    )
    WHERE value::VARCHAR NOT IN ('null', '""', '[]')
), checked AS (
    SELECT task_id, key, text,
        nullif(list_transform(items, lambda item: item ->> '$'), []) AS texts,
        CASE
            WHEN key LIKE '%Date' THEN regexp_full_match(text, '\d{4}-\d{2}-\d{2}')
                AND try_cast(text AS DATE) IS NOT NULL
            WHEN key LIKE '%Age' THEN regexp_full_match(text, '\d+')
                AND try_cast(text AS BIGINT) IS NOT NULL
            WHEN key = 'sex' THEN kind = 'VARCHAR'
            WHEN kind NOT IN ('VARCHAR', 'ARRAY') THEN false
            WHEN key IN ('categoryIds', 'targetPageFlow') THEN len(list_filter(items, lambda item:
                NOT regexp_full_match(item ->> '$', '\d+')
                OR try_cast(item ->> '$' AS BIGINT) IS NULL)) = 0
            ELSE len(list_filter(items, lambda item: json_type(item) <> 'VARCHAR')) = 0
        END AS is_sound
    FROM given
)
SELECT task_id,
    try_cast(any_value(text) FILTER (key = 'startDate') AS DATE) AS start_date,
    try_cast(any_value(text) FILTER (key = 'endDate') AS DATE) AS end_date,
    try_cast(any_value(text) FILTER (key = 'startAge') AS BIGINT) AS start_age,
    try_cast(any_value(text) FILTER (key = 'endAge') AS BIGINT) AS end_age,
    any_value(text) FILTER (key = 'sex') AS sex,
    any_value(texts) FILTER (key = 'professionals') AS professionals,
    any_value(texts) FILTER (key = 'cities') AS cities,
    any_value(texts) FILTER (key = 'keywords') AS keywords,
    try_cast(any_value(texts) FILTER (key = 'categoryIds') AS BIGINT[]) AS categories,
    try_cast(any_value(texts) FILTER (key = 'targetPageFlow') AS BIGINT[]) AS flow
FROM checked
GROUP BY task_id
HAVING bool_and(is_sound) AND count(*) FILTER (key LIKE '%Date') = 2
