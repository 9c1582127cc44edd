SELECT payload
FROM (
    SELECT (epoch_us(click_time) // 1000) || ' ' || province || ' ' || city || ' ' || user_id
        || ' ' || ad_id AS payload
    FROM ad_click_outbox
)
WHERE regexp_full_match(payload, '\d{13}( \d+){4}')
