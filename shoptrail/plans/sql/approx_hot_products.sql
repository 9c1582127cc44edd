SELECT product_id, count(*) AS approx_clicks
FROM product_events
WHERE kind = 'click'
GROUP BY product_id
QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
