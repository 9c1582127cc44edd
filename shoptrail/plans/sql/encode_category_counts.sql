SELECT category_id,
    'categoryid=' || category_id
        || '|clickCount=' || count(*) FILTER (kind = 'click')
        || '|orderCount=' || count(*) FILTER (kind = 'order')
        || '|payCount=' || count(*) FILTER (kind = 'pay') AS packed
FROM category_events
GROUP BY category_id
