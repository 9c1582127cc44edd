SELECT action_time::DATE AS event_date, count(DISTINCT raw_row) AS stored_rows,
    count(DISTINCT raw_row) FILTER (action_date > action_time::DATE) AS late_rows,
    count(*) - count(DISTINCT raw_row) AS repeats_dropped
FROM typed_actions
WHERE is_valid
GROUP BY event_date
