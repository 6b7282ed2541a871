WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY lower(event_id)
        ORDER BY kafka_timestamp, kafka_topic, kafka_partition, kafka_offset) AS arrival
    FROM decoded
    WHERE event_id IS NOT NULL
)
SELECT kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, message_key, lower(event_id) AS event_id,
       order_id, customer_id, product_id, quantity, unit_price, line_total, status, city, event_time
FROM ranked
WHERE arrival = 1
