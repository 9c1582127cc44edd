WITH buyers AS (
    SELECT list_sort(list(DISTINCT action_time::DATE)) AS days
    FROM valid_actions
    WHERE user_id IS NOT NULL AND pay_category_ids IS NOT NULL
    GROUP BY user_id
), waits AS (
    SELECT len(days) > 1 AS returned,
        (coalesce(days[2], (SELECT max(action_time)::DATE FROM valid_actions)) - days[1])::INT
            AS wait_days
    FROM buyers
), steps AS (
    SELECT wait_days, (SELECT count(*) FROM waits WHERE wait_days >= w.wait_days) AS at_risk,
        count(*) FILTER (returned) AS returned_buyers,
        count(*) FILTER (NOT returned) AS censored_buyers
    FROM waits w
    GROUP BY wait_days
)
SELECT *, 1 - product(1 - returned_buyers / at_risk) OVER (ORDER BY wait_days) AS repeat_rate
FROM steps
