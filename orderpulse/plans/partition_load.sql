WITH per_key AS (
    SELECT topic, "partition", key, count(*) AS n
    FROM order_envelopes
    GROUP BY topic, "partition", key
),
keys AS (
    SELECT topic, "partition",
           CAST(sum(n) AS BIGINT) AS messages,
           count(key) AS distinct_keys,
           CAST(coalesce(sum(n) FILTER (WHERE key IS NULL), 0) AS BIGINT) AS keyless_messages,
           arg_max(key, struct_pack(m := n, k := key)) FILTER (WHERE key IS NOT NULL) AS top_key_bytes,
           CAST(coalesce(max(n) FILTER (WHERE key IS NOT NULL), 0) AS BIGINT) AS top_key_messages
    FROM per_key
    GROUP BY topic, "partition"
),
positions AS (
    SELECT topic, "partition", count(DISTINCT "offset") AS positions
    FROM order_envelopes
    GROUP BY topic, "partition"
)
SELECT k.topic, k."partition", k.messages, p.positions, k.distinct_keys, k.keyless_messages,
       decode(k.top_key_bytes) AS top_key, k.top_key_messages,
       k.top_key_messages / k.messages AS top_key_share
FROM keys k
JOIN positions p ON p.topic = k.topic AND p."partition" = k."partition"
