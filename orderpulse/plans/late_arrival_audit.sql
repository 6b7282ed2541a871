SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, event_id, status, event_time, kafka_timestamp,
       (epoch_us(kafka_timestamp) - epoch_us(event_time)) / 1e6 AS lateness_seconds
FROM decoded
WHERE event_time IS NOT NULL AND epoch_us(kafka_timestamp) - epoch_us(event_time) > 120000000
