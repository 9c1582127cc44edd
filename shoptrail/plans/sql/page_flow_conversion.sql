WITH visits AS (
    SELECT page_id,
        lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS next_page
    FROM dated_actions
    WHERE page_id IS NOT NULL
)
SELECT step_no, from_page::BIGINT AS from_page, to_page::BIGINT AS to_page,
    count(page_id) AS from_visits, count(*) FILTER (next_page = to_page) AS moves,
    moves / nullif(from_visits, 0) AS conversion_rate
FROM (VALUES (1, 0, 1), (2, 1, 3), (3, 3, 4), (4, 4, 5), (5, 5, 6), (6, 6, 7))
    AS steps(step_no, from_page, to_page)
LEFT JOIN visits ON page_id = from_page
GROUP BY step_no, from_page, to_page
