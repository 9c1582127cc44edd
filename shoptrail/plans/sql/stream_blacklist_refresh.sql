WITH waves(wave, begins_at) AS (
    VALUES (1, '-infinity'::TIMESTAMP), (2, '2025-03-10'), (3, '2025-03-17'), (4, '2025-03-24')
), placed AS (
    SELECT message_id, max(wave) AS wave, user_id, ad_id, max(begins_at) AS began_at
    FROM passing_clicks JOIN waves ON received_at >= begins_at
    GROUP BY ALL
)
SELECT message_id, wave, user_id, ad_id
FROM placed
ANTI JOIN ad_blacklist_requests
    ON user_id = userid AND make_timestamp(epoch_us(requested_at)) < began_at
