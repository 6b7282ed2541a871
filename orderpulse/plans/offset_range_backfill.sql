-- The registered run reads every partition from its first to its last offset.
SELECT key, value, topic, "partition", "offset", "timestamp"
FROM order_envelopes
WHERE topic = 'order-events'
