-- The pattern refuses what this engine's JSON reader forgives: trailing commas, NaN and Infinity.
SELECT DISTINCT product_id, product_name,
    CASE WHEN json_valid(extend_info) AND NOT regexp_matches(
        regexp_replace(extend_info, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]|(?i:nan|inf)')
    THEN CASE WHEN json_type(extend_info, '$.product_status') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string(extend_info, '$.product_status') AS INT) END
    END AS product_status
FROM product_info
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY product_id)
