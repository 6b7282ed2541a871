WITH ends AS (
    SELECT topic, "partition", max("offset") + 1 AS end_offset
    FROM order_envelopes
    GROUP BY topic, "partition"
),
pending AS (
    SELECT o.group_id, o.topic, o."partition", count(DISTINCT e."offset") AS pending
    FROM consumer_offsets o
    JOIN order_envelopes e
      ON e.topic = o.topic AND e."partition" = o."partition" AND e."offset" >= o.committed_offset
    GROUP BY o.group_id, o.topic, o."partition"
)
SELECT o.group_id, o.topic, o."partition", o.committed_offset, ends.end_offset,
       CASE WHEN ends.end_offset IS NOT NULL THEN greatest(ends.end_offset - o.committed_offset, 0) END AS offset_lag,
       coalesce(pending.pending, 0) AS pending
FROM consumer_offsets o
LEFT JOIN ends ON ends.topic = o.topic AND ends."partition" = o."partition"
LEFT JOIN pending ON pending.group_id = o.group_id AND pending.topic = o.topic AND pending."partition" = o."partition"
