SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS archive_hour, topic, "partition",
       count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (value IS NULL) AS null_payloads,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS payload_bytes
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM order_envelopes)
GROUP BY ALL
