WITH steps AS (
    SELECT page_id AS from_page, coalesce(lead(page_id) OVER in_order, -1) AS to_page,
        date_diff('second', action_time, lead(action_time) OVER in_order) AS pause
    FROM valid_actions
    WHERE page_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY session_id ORDER BY action_time, page_id)
)
SELECT from_page, to_page, count(*) AS moves,
    count(*) / (sum(count(*)) OVER (PARTITION BY from_page))::DOUBLE AS ratio,
    avg(pause) AS avg_seconds
FROM steps
GROUP BY from_page, to_page
