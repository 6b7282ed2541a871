WITH passed AS (
    SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, payload, event_id, order_id, customer_id,
           product_id, status, event_time
    FROM decoded
    WHERE event_id IS NOT NULL AND quantity > 0 AND unit_price >= 0 AND line_total >= 0
),
classified AS (
    SELECT kafka_topic, kafka_partition, kafka_offset, payload,
        CASE
            WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR status IS NULL
                 OR event_time IS NULL THEN 'null_or_mistyped'
            WHEN NOT regexp_full_match(event_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'bad_uuid'
        END AS reject_reason
    FROM passed
)
SELECT kafka_topic, kafka_partition, kafka_offset, payload, reject_reason
FROM classified
WHERE reject_reason IS NOT NULL
