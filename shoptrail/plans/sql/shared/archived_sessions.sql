WITH fields AS (
    SELECT line_id, list_transform(
        ['sessionid', 'searchwords', 'clickCategoryIds', 'visitLength', 'stepLength', 'startTime',
            'age', 'professional', 'sex', 'city'],
        lambda key: nullif(regexp_extract('|' || packed, '\|' || key || '=([^|]+)', 1), '')) AS f
    FROM packed_sessions
), listed AS (
    SELECT *, try_cast(list_filter(string_split(f[3], ','), lambda id: id <> '') AS BIGINT[]) AS ids
    FROM fields
)
SELECT line_id, f[1] AS session_id, f[2] AS search_keywords,
    CASE WHEN regexp_full_match(f[3], '[\d,]*') AND len(ids) > 0 AND list_count(ids) = len(ids)
        THEN array_to_string(ids, ',') END AS click_category_ids,
    CASE WHEN regexp_full_match(f[4], '\d+') THEN try_cast(f[4] AS BIGINT) END AS visit_length,
    CASE WHEN regexp_full_match(f[5], '\d+') THEN try_cast(f[5] AS BIGINT) END AS step_length,
    CASE WHEN f[6] >= '0001'
        AND regexp_full_match(f[6], '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
        THEN try_strptime(f[6], '%Y-%m-%d %H:%M:%S') END AS start_time,
    CASE WHEN regexp_full_match(f[7], '\d+') THEN try_cast(f[7] AS INT) END AS age,
    f[8] AS professional, f[9] AS sex, f[10] AS city
FROM listed
