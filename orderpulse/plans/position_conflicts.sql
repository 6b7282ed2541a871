WITH candidates AS (
    SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, lower(event_id) AS event_id,
           order_id, status, line_total, event_time
    FROM decoded
    WHERE event_id IS NOT NULL AND quantity > 0 AND unit_price >= 0 AND line_total >= 0
      AND order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND status IS NOT NULL
      AND event_time IS NOT NULL
      AND regexp_full_match(event_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
),
holders AS (
    SELECT kafka_topic, kafka_partition, kafka_offset, lower(arg_min(event_id, id)) AS holder_event_id,
           arg_min(loaded_at, id) AS holder_loaded_at
    FROM loaded_order_events
    GROUP BY ALL
),
placed AS (
    SELECT *, bool_and(holder_event_id IS NOT NULL) OVER (PARTITION BY event_id) AS all_held
    FROM candidates LEFT JOIN holders USING (kafka_topic, kafka_partition, kafka_offset)
)
SELECT * EXCLUDE (all_held)
FROM placed
WHERE all_held AND event_id NOT IN (SELECT lower(event_id) FROM loaded_order_events)
