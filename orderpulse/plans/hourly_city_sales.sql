-- trim() is given the characters with the Unicode property White_Space.
WITH paid AS (
    SELECT *, nullif(nfc_normalize(lower(trim(city, concat(
        chr(9), chr(10), chr(11), chr(12), chr(13), ' ', chr(133), chr(160), chr(5760),
        array_to_string(list_transform(range(8192, 8203), lambda c: chr(c::INTEGER)), ''),
        chr(8232), chr(8233), chr(8239), chr(8287), chr(12288))))), '') AS plain_city
    FROM loaded_order_events
    WHERE status = 'paid' AND quantity > 0 AND line_total >= 0
)
SELECT date_trunc('hour', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS sales_hour, plain_city AS city,
       count(DISTINCT order_id) AS orders_count, CAST(sum(quantity) AS BIGINT) AS items_count,
       CAST(sum(line_total) AS DECIMAL(18, 2)) AS revenue
FROM paid
GROUP BY ALL
