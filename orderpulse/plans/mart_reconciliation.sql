WITH recomputed AS (
    SELECT date_trunc('minute', event_time) AS window_start,
           date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
           count(DISTINCT order_id) AS orders_count,
           CAST(sum(quantity) AS BIGINT) AS items_count,
           CAST(sum(line_total) AS DECIMAL(18, 2)) AS revenue
    FROM loaded_order_events
    WHERE status = 'paid' AND quantity > 0 AND line_total >= 0
    GROUP BY date_trunc('minute', event_time)
)
SELECT coalesce(m.window_start, e.window_start) AS window_start,
       coalesce(m.window_end, e.window_end) AS window_end,
       m.orders_count AS mart_orders, m.items_count AS mart_items, m.revenue AS mart_revenue,
       e.orders_count AS events_orders, e.items_count AS events_items, e.revenue AS events_revenue,
       CASE
           WHEN m.window_start IS NULL THEN 'events_only'
           WHEN e.window_start IS NULL THEN 'mart_only'
           WHEN m.orders_count = e.orders_count AND m.items_count = e.items_count AND m.revenue = e.revenue
               THEN 'match'
           ELSE 'differs'
       END AS verdict
FROM minute_sales_marts m
FULL OUTER JOIN recomputed e ON m.window_start = e.window_start AND m.window_end = e.window_end
