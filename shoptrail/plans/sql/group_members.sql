SELECT city, count(*) AS member_count, string_agg(description, '; ' ORDER BY description) AS members
FROM (
    SELECT city, 'addr: ' || coalesce(city, 'null') || ' name: ' || coalesce(full_name, 'null')
        || ' age: ' || coalesce(age::VARCHAR, 'null') AS description
    FROM user_profiles
)
GROUP BY city
