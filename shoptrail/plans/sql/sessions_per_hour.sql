SELECT start_time::DATE AS start_date, hour(start_time)::INT AS start_hour,
    count(*) AS session_count
FROM age_cohort
GROUP BY ALL
