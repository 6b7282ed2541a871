SELECT spark_batch_id, count(*) AS rows, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM loaded_order_events
GROUP BY spark_batch_id
