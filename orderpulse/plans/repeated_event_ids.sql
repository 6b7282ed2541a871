SELECT lower(event_id) AS event_id,
       count(DISTINCT kafka_topic || '/' || kafka_partition || '/' || kafka_offset) AS positions,
       count(*) AS deliveries
FROM decoded
WHERE event_id IS NOT NULL
GROUP BY lower(event_id)
HAVING count(DISTINCT kafka_topic || '/' || kafka_partition || '/' || kafka_offset) >= 2
