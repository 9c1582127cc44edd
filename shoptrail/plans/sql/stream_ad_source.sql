SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM ad_click_log
