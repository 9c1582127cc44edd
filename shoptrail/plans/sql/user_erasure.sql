WITH named AS (
    SELECT DISTINCT userid FROM ad_blacklist_requests WHERE userid <> -1
), verdicts AS (
    SELECT 'user_visit_action' AS table_name, action_date AS row_date,
        user_id IN (FROM named) OR user_id IS NULL AND session_id IN (
            SELECT session_id FROM typed_actions WHERE user_id IN (FROM named)) AS erased
    FROM typed_actions
    UNION ALL
    SELECT 'user_info', make_timestamp(epoch_us(loaded_at))::DATE, user_id IN (FROM named)
    FROM user_info
    UNION ALL
    SELECT 'ad_click_log', make_timestamp(epoch_us(m.received_at))::DATE,
        CASE WHEN user_id IS NOT NULL THEN user_id IN (FROM named) ELSE list_has_any(
            regexp_extract_all(m.payload, '[0-9]+'), (SELECT list(userid::VARCHAR) FROM named)) END
    FROM ad_click_log m LEFT JOIN valid_clicks USING (message_id)
)
SELECT table_name, row_date, count(*) FILTER (erased) AS erased_rows,
    count(*) - erased_rows AS kept_rows
FROM verdicts
GROUP BY table_name, row_date
