SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS received_hour,
    count(*) AS messages,
    count(*) - count(lag_ms) AS invalid_messages,
    count(*) FILTER (arrival > 1) AS resent_clicks,
    count(*) FILTER (lag_ms > 60000) AS late_clicks,
    list(lag_ms ORDER BY lag_ms NULLS LAST)[(count(lag_ms) + 1) // 2] AS median_lag_ms,
    max(lag_ms) AS max_lag_ms
FROM ad_click_log
LEFT JOIN (
    SELECT message_id, epoch_us(received_at) // 1000 - epoch_ms(click_time) AS lag_ms,
        row_number() OVER (PARTITION BY payload ORDER BY received_at, message_id) AS arrival
    FROM valid_clicks
) USING (message_id)
GROUP BY received_hour
