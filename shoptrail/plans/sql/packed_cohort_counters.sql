SELECT bucket AS counter, count(line_id) AS sessions
FROM length_buckets
LEFT JOIN (SELECT * FROM archived_sessions WHERE age BETWEEN 20 AND 50)
    ON metric = 'all' OR if(metric = 'visit_length', visit_length, step_length) BETWEEN low AND high
GROUP BY bucket
