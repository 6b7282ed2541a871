SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, event_id, quantity, unit_price, line_total,
       CAST(quantity * unit_price AS DECIMAL(23, 2)) AS expected_total,
       CAST(line_total - CAST(quantity * unit_price AS DECIMAL(23, 2)) AS DECIMAL(24, 2)) AS difference
FROM decoded
WHERE event_id IS NOT NULL AND quantity > 0 AND unit_price >= 0 AND line_total >= 0
  AND line_total <> quantity * unit_price
