WITH held AS (
    SELECT DISTINCT order_id, product_id FROM loaded_order_events
),
orders AS (
    SELECT product_id, count(*) AS held_by FROM held GROUP BY product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(oa.held_by) AS orders_a, any_value(ob.held_by) AS orders_b
FROM held a
JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN orders oa ON oa.product_id = a.product_id
JOIN orders ob ON ob.product_id = b.product_id
GROUP BY a.product_id, b.product_id
HAVING count(*) > 1
