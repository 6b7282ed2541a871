WITH arrived AS (
    SELECT *, row_number() OVER (
        PARTITION BY lower(event_id)
        ORDER BY kafka_timestamp, kafka_topic, kafka_partition, kafka_offset) AS arrival
    FROM decoded
    WHERE event_id IS NOT NULL AND quantity > 0 AND unit_price >= 0 AND line_total >= 0
      AND order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND status IS NOT NULL
      AND event_time IS NOT NULL
      AND regexp_full_match(event_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY event_time DESC, kafka_timestamp DESC, kafka_topic DESC, kafka_partition DESC,
                 kafka_offset DESC) AS age
    FROM arrived
    WHERE arrival = 1
)
SELECT order_id, max(status) FILTER (age = 1) AS status, max(city) FILTER (age = 1) AS city,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time, count(*) AS events_count,
       CAST(coalesce(sum(line_total) FILTER (status = 'paid'), 0) AS DECIMAL(18, 2)) AS paid_total
FROM ranked
GROUP BY order_id
