WITH hours AS (
    SELECT start_time::DATE AS start_date, hour(start_time)::INT AS start_hour,
        count(*) AS session_count
    FROM age_cohort
    GROUP BY ALL
), shares AS (
    SELECT *, session_count / (sum(session_count) OVER (PARTITION BY start_date))::DOUBLE AS share,
        count(DISTINCT start_date) OVER () AS day_count
    FROM hours
)
SELECT budget, start_date, start_hour, session_count,
    least(session_count, floor(share * (budget // day_count)))::BIGINT AS quota
FROM shares, (VALUES (100), (1000)) AS budgets(budget)
