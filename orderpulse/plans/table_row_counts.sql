SELECT 'raw_order_events' AS table_name, count(*) AS row_count FROM received_order_events
UNION ALL
SELECT 'spark_order_events', count(*) FROM loaded_order_events
