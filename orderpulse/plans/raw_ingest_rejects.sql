-- Positions the consumer group reads (at or after its committed offsets) whose payload
-- cannot be stored, with the first failing reason.
WITH committed AS (
    SELECT DISTINCT topic, "partition", committed_offset
    FROM consumer_offsets
    WHERE group_id = 'order-events-postgres-consumer'
),
positions AS (
    SELECT DISTINCT d.kafka_topic, d.kafka_partition, d.kafka_offset, d.payload, d.is_utf8, d.is_json,
           d.is_object, d.payload_keys, d.event_id, d.order_id, d.customer_id, d.product_id, d.quantity,
           d.unit_price, d.line_total, d.status, d.event_time
    FROM decoded d
    LEFT JOIN committed c ON c.topic = d.kafka_topic AND c."partition" = d.kafka_partition
    WHERE c.committed_offset IS NULL OR d.kafka_offset >= c.committed_offset
),
classified AS (
    SELECT kafka_topic, kafka_partition, kafka_offset, payload,
        CASE
            WHEN NOT is_utf8 OR NOT coalesce(is_json, false) THEN 'unparseable'
            WHEN NOT is_object THEN 'not_object'
            WHEN NOT list_has_all(payload_keys, ['event_id', 'order_id', 'customer_id', 'product_id', 'quantity',
                                                 'unit_price', 'line_total', 'status', 'event_time'])
                THEN 'missing_field'
            WHEN event_id IS NULL OR order_id IS NULL OR customer_id IS NULL OR product_id IS NULL
                 OR quantity IS NULL OR unit_price IS NULL OR line_total IS NULL OR status IS NULL
                 OR event_time IS NULL THEN 'null_or_mistyped'
            WHEN NOT regexp_full_match(event_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
                THEN 'bad_uuid'
            WHEN quantity <= 0 OR unit_price < 0 OR line_total < 0 THEN 'check_failed'
        END AS reject_reason
    FROM positions
)
SELECT kafka_topic, kafka_partition, kafka_offset, payload, reject_reason
FROM classified
WHERE reject_reason IS NOT NULL
