WITH reads AS (
    SELECT kafka_topic, kafka_partition, kafka_offset, count(*) AS reads
    FROM decoded
    GROUP BY kafka_topic, kafka_partition, kafka_offset
),
positions AS (
    SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, event_id, order_id, customer_id, product_id,
           quantity, unit_price, line_total, status, event_time
    FROM decoded
),
audited AS (
    SELECT p.*, r.reads,
           count(*) FILTER (WHERE p.event_id IS NOT NULL) OVER (PARTITION BY lower(p.event_id)) AS id_positions
    FROM positions p JOIN reads r USING (kafka_topic, kafka_partition, kafka_offset)
)
SELECT 'event_id_null' AS rule, count(*) FILTER (WHERE event_id IS NULL) AS violations FROM audited
UNION ALL SELECT 'order_id_null', count(*) FILTER (WHERE order_id IS NULL) FROM audited
UNION ALL SELECT 'customer_id_null', count(*) FILTER (WHERE customer_id IS NULL) FROM audited
UNION ALL SELECT 'product_id_null', count(*) FILTER (WHERE product_id IS NULL) FROM audited
UNION ALL SELECT 'quantity_null', count(*) FILTER (WHERE quantity IS NULL) FROM audited
UNION ALL SELECT 'unit_price_null', count(*) FILTER (WHERE unit_price IS NULL) FROM audited
UNION ALL SELECT 'line_total_null', count(*) FILTER (WHERE line_total IS NULL) FROM audited
UNION ALL SELECT 'status_null', count(*) FILTER (WHERE status IS NULL) FROM audited
UNION ALL SELECT 'event_time_null', count(*) FILTER (WHERE event_time IS NULL) FROM audited
UNION ALL SELECT 'event_id_not_uuid', count(*) FILTER (WHERE NOT regexp_full_match(event_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) FROM audited
UNION ALL SELECT 'quantity_not_positive', count(*) FILTER (WHERE quantity <= 0) FROM audited
UNION ALL SELECT 'unit_price_negative', count(*) FILTER (WHERE unit_price < 0) FROM audited
UNION ALL SELECT 'line_total_negative', count(*) FILTER (WHERE line_total < 0) FROM audited
UNION ALL SELECT 'event_id_repeated', count(*) FILTER (WHERE event_id IS NOT NULL AND id_positions > 1) FROM audited
UNION ALL SELECT 'position_repeated', count(*) FILTER (WHERE reads > 1) FROM audited
