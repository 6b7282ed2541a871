-- Sequential first-wins insertion, stated as: valid rows whose position and event id are
-- not stored, then the first arrival per event id.
WITH valid AS (
    SELECT * FROM decoded WHERE (CASE
            WHEN NOT is_utf8 OR NOT coalesce(is_json, false) THEN 'unparseable'
            WHEN NOT is_object THEN 'not_object'
            WHEN NOT list_has_all(payload_keys, ['event_id', 'order_id', 'customer_id', 'product_id', 'quantity',
                                                 'unit_price', 'line_total', 'status', 'event_time'])
                THEN 'missing_field'
            WHEN event_id IS NULL OR order_id IS NULL OR customer_id IS NULL OR product_id IS NULL
                 OR quantity IS NULL OR unit_price IS NULL OR line_total IS NULL OR status IS NULL
                 OR event_time IS NULL THEN 'null_or_mistyped'
            WHEN NOT regexp_full_match(event_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'bad_uuid'
            WHEN quantity <= 0 OR unit_price < 0 OR line_total < 0 THEN 'check_failed'
        END) IS NULL
),
fresh AS (
    SELECT v.*
    FROM valid v
    WHERE NOT EXISTS (
            SELECT 1 FROM received_order_events r
            WHERE r.kafka_topic = v.kafka_topic AND r.kafka_partition = v.kafka_partition
              AND r.kafka_offset = v.kafka_offset)
      AND NOT EXISTS (
            SELECT 1 FROM received_order_events r WHERE lower(r.event_id) = lower(v.event_id))
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY lower(event_id)
        ORDER BY kafka_timestamp, kafka_topic, kafka_partition, kafka_offset) AS arrival
    FROM fresh
)
SELECT lower(event_id) AS event_id, order_id, customer_id, product_id, quantity, unit_price, line_total,
       status, city, event_time, kafka_topic, kafka_partition, kafka_offset
FROM ranked
WHERE arrival = 1
