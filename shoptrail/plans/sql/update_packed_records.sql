SELECT line_id, masked AS packed, masked IS DISTINCT FROM original AS is_changed
FROM (
    SELECT line_id, packed AS original,
        regexp_replace(packed, '(^|\|)city(=[^|]*)?(\||$)', '\1city=withheld\3') AS masked
    FROM packed_sessions
)
