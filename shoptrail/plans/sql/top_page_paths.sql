WITH numbered AS (
    SELECT session_id, page_id, row_number() OVER in_order AS place,
        lag(page_id) OVER in_order AS previous_page
    FROM valid_actions
    WHERE page_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY session_id ORDER BY action_time, page_id)
), paths AS (
    SELECT session_id, list(page_id) OVER (
        PARTITION BY session_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS stops
    FROM numbered
    WHERE page_id IS DISTINCT FROM previous_page
), counts AS (
    SELECT array_to_string(stops, '>') AS page_path, count(DISTINCT session_id) AS sessions,
        count(*) AS occurrences
    FROM paths
    WHERE len(stops) = 4
    GROUP BY page_path
)
SELECT row_number() OVER (ORDER BY sessions DESC, occurrences DESC, page_path)::INT AS rank_no, *
FROM counts
QUALIFY rank_no <= 100
