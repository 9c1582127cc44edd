WITH split_payloads AS (
    SELECT *, try_cast(string_split(payload, ' ') AS BIGINT[]) AS fields
    FROM ad_click_log
    WHERE regexp_full_match(payload, '\d{13}( \d+){4}')
)
SELECT message_id, make_timestamp(epoch_us(received_at)) AS received_at, payload,
    epoch_ms(fields[1]) AS click_time, epoch_ms(fields[1])::DATE AS click_date,
    fields[2] AS province, fields[3] AS city, fields[4] AS user_id, fields[5] AS ad_id
FROM split_payloads
WHERE list_count(fields) = 5
