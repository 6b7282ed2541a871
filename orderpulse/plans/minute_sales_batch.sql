SELECT date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       count(DISTINCT order_id) AS orders_count,
       CAST(sum(quantity) AS BIGINT) AS items_count,
       CAST(sum(line_total) AS DECIMAL(18, 2)) AS revenue
FROM decoded
WHERE event_id IS NOT NULL AND quantity > 0 AND line_total >= 0 AND status = 'paid' AND event_time IS NOT NULL
GROUP BY date_trunc('minute', event_time)
