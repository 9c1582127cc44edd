SELECT search_keyword, category_id, count(*) AS click_count, count(DISTINCT session_id) AS sessions
FROM credited_clicks
GROUP BY ALL
