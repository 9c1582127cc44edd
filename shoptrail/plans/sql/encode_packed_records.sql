WITH fields AS (
    SELECT session_id, list_transform(
        [session_id, array_to_string(keywords, ','), array_to_string(categories, ','),
            visit_length::VARCHAR, step_length::VARCHAR, strftime(start_time, '%Y-%m-%d %H:%M:%S'),
            age::VARCHAR, professional, sex, city],
        lambda value: coalesce(value, '')) AS f
    FROM all_sessions JOIN user_profiles USING (user_id)
), checked AS (
    SELECT *, regexp_matches(array_to_string(f, ''), '[|\r\n]') AS is_rejected FROM fields
)
SELECT session_id,
    CASE WHEN NOT is_rejected THEN array_to_string(list_transform(
        ['sessionid', 'searchwords', 'clickCategoryIds', 'visitLength', 'stepLength', 'startTime',
            'age', 'professional', 'sex', 'city'],
        lambda key, place: key || '=' || f[place]), '|') END AS packed,
    is_rejected
FROM checked
