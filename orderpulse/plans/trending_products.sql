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
sold AS (
    SELECT make_timestamptz((epoch_us(event_time) // 300000000 - slices.back) * 300000000) AS window_start,
           product_id, CAST(sum(quantity) AS BIGINT) AS items_count, CAST(sum(line_total) AS DECIMAL(18, 2)) AS revenue
    FROM arrived, (SELECT unnest([0, 1, 2]) AS back) AS slices
    WHERE arrival = 1 AND status = 'paid'
    GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       CAST(row_number() OVER (
           PARTITION BY window_start ORDER BY items_count DESC, revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, items_count, revenue
FROM sold
QUALIFY rank <= 10
