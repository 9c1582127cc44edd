SELECT start_time::DATE AS start_date, metric, bucket, count(*) AS session_count,
    count(*) / any_value(day_total) AS ratio
FROM (SELECT *, count(*) OVER (PARTITION BY start_time::DATE) AS day_total FROM age_cohort)
JOIN length_buckets ON if(metric = 'visit_length', visit_length, step_length) BETWEEN low AND high
GROUP BY ALL
