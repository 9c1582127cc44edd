WITH counts AS (
    SELECT event_date, keyword, count(DISTINCT session_id) AS sessions, count(*) AS searches
    FROM folded_searches
    WHERE keyword <> ''
    GROUP BY ALL
)
SELECT event_date,
    row_number() OVER (PARTITION BY event_date ORDER BY sessions DESC, searches DESC, keyword)::INT
        AS rank_no,
    keyword, sessions, searches
FROM counts
QUALIFY rank_no <= 10
