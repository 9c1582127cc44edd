SELECT hour_start, ad_id,
    count(*) FILTER (received_at <= hour_start + INTERVAL 70 MINUTE) AS on_time_clicks,
    count(*) FILTER (received_at > hour_start + INTERVAL 70 MINUTE) AS late_clicks
FROM (SELECT *, date_trunc('hour', click_time) AS hour_start FROM passing_clicks)
GROUP BY ALL
