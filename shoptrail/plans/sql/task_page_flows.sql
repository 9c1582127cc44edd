-- A session reaches a step if its pages, written as text, match the flow so far with gaps.
WITH trails AS (
    SELECT task_id, session_id,
        string_agg('<' || page_id || '>', '' ORDER BY action_time, page_id) AS trail
    FROM task_sessions JOIN valid_actions USING (session_id)
    WHERE action_date BETWEEN start_date AND end_date
    GROUP BY ALL
), steps AS (
    SELECT task_id, generate_subscripts(flow, 1)::INT AS step_no, unnest(flow) AS page_id, flow
    FROM valid_tasks
), reached AS (
    SELECT task_id, step_no, page_id,
        count(*) FILTER (
            regexp_matches(trail, '<' || array_to_string(flow[:step_no], '>.*<') || '>')
        ) AS sessions
    FROM steps LEFT JOIN trails USING (task_id)
    GROUP BY ALL
)
SELECT *,
    sessions / nullif(lag(sessions) OVER (PARTITION BY task_id ORDER BY step_no), 0) AS step_rate
FROM reached
