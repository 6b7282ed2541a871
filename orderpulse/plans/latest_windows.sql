SELECT window_start, window_end, orders_count, items_count, revenue, spark_batch_id, loaded_at
FROM minute_sales_marts
ORDER BY window_start DESC
LIMIT 10
