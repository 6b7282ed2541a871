WITH raw AS (
    SELECT lower(event_id) AS event_id, kafka_topic, kafka_partition, kafka_offset FROM received_order_events
),
validated AS (
    SELECT lower(event_id) AS event_id, kafka_topic, kafka_partition, kafka_offset FROM loaded_order_events
),
joined AS (
    SELECT coalesce(r.event_id, v.event_id) AS event_id,
           r.kafka_partition AS raw_partition, r.kafka_offset AS raw_offset,
           v.kafka_partition AS validated_partition, v.kafka_offset AS validated_offset,
           CASE
               WHEN v.event_id IS NULL THEN 'raw_only'
               WHEN r.event_id IS NULL THEN 'validated_only'
               WHEN r.kafka_topic IS DISTINCT FROM v.kafka_topic
                    OR r.kafka_partition IS DISTINCT FROM v.kafka_partition
                    OR r.kafka_offset IS DISTINCT FROM v.kafka_offset THEN 'moved'
           END AS verdict
    FROM raw r FULL OUTER JOIN validated v ON r.event_id = v.event_id
)
SELECT * FROM joined WHERE verdict IS NOT NULL
