-- Sets grow one category at a time, in ascending order, for as long as they stay frequent.
WITH RECURSIVE items AS (
    SELECT DISTINCT session_id, category_id FROM category_events WHERE kind = 'order'
), total AS (
    SELECT count(DISTINCT session_id) AS n FROM items
), held AS (
    SELECT DISTINCT session_id, []::BIGINT[] AS ids FROM items
    UNION ALL
    SELECT session_id, list_append(ids, category_id)
    FROM held JOIN items USING (session_id)
    WHERE len(ids) < 4 AND category_id > coalesce(ids[-1], -1)
    QUALIFY count(*) OVER (PARTITION BY ids, category_id)
        >= (SELECT greatest(5, n / 500) FROM total)
)
SELECT array_to_string(ids, ',') AS category_ids, len(ids)::INT AS set_size, count(*) AS baskets,
    count(*) / (SELECT n FROM total) AS support
FROM held
WHERE len(ids) > 0
GROUP BY ids
