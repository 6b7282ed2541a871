SELECT p.id, p.event_id, p.order_id, p.line_total, p.event_time AS paid_time, s.id AS shipped_id, s.event_time AS shipped_time,
       (epoch_us(s.event_time) - epoch_us(p.event_time)) / 1e6 AS wait_seconds
FROM loaded_order_events p
LEFT JOIN LATERAL (
    SELECT id, event_time
    FROM loaded_order_events
    WHERE status = 'shipped' AND order_id = p.order_id AND event_time >= p.event_time
    ORDER BY event_time, id
    LIMIT 1
) s ON true
WHERE p.status = 'paid'
