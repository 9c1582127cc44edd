WITH starts AS (
    SELECT start_time AS moment, count(*) AS started FROM all_sessions GROUP BY ALL
), levels AS (
    SELECT moment, started, count(*) AS open_sessions
    FROM starts JOIN all_sessions ON moment BETWEEN start_time AND end_time
    GROUP BY ALL
)
SELECT date_trunc('hour', moment) AS hour_start, sum(started)::BIGINT AS started_sessions,
    max(open_sessions) AS peak_open, first(moment ORDER BY open_sessions DESC, moment) AS peak_time
FROM levels
GROUP BY ALL
