SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, ad_id, count(*) AS click_count
FROM (
    SELECT ad_id,
        epoch_ms((epoch_ms(click_time) // 600000 - unnest(range(6))) * 600000) AS window_start
    FROM passing_clicks
)
GROUP BY ALL
