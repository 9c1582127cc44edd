SELECT bucket, count(*) AS session_count
FROM age_cohort JOIN length_buckets ON metric = 'visit_length' AND visit_length BETWEEN low AND high
GROUP BY bucket
