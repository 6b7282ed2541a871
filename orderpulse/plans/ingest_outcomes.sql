WITH committed AS (
    SELECT DISTINCT topic, "partition", committed_offset
    FROM consumer_offsets
    WHERE group_id = 'order-events-postgres-consumer'
),
read AS (
    SELECT d.*, CASE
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
        END AS reject_reason
    FROM decoded d
    LEFT JOIN committed c ON c.topic = d.kafka_topic AND c."partition" = d.kafka_partition
    WHERE c.committed_offset IS NULL OR d.kafka_offset >= c.committed_offset
),
fresh AS (
    SELECT v.*
    FROM read v
    WHERE v.reject_reason IS NULL
      AND NOT EXISTS (
            SELECT 1 FROM received_order_events r
            WHERE r.kafka_topic = v.kafka_topic AND r.kafka_partition = v.kafka_partition
              AND r.kafka_offset = v.kafka_offset)
      AND NOT EXISTS (
            SELECT 1 FROM received_order_events r WHERE lower(r.event_id) = lower(v.event_id))
),
inserted AS (
    SELECT count(DISTINCT lower(event_id)) AS n FROM fresh
),
totals AS (
    SELECT count(*) FILTER (WHERE reject_reason IS NOT NULL) AS invalid,
           count(*) FILTER (WHERE reject_reason IS NULL) AS valid
    FROM read
)
SELECT 'inserted' AS outcome, CAST(n AS BIGINT) AS rows FROM inserted
UNION ALL SELECT 'duplicate_skipped', CAST(valid - n AS BIGINT) FROM totals, inserted
UNION ALL SELECT 'invalid', CAST(invalid AS BIGINT) FROM totals
