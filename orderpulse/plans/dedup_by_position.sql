-- Copies of a position are identical rows, so a distinct keeps one per position.
SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, message_key, event_id, order_id, customer_id, product_id, quantity, unit_price, line_total, status, city, event_time
FROM decoded
