SELECT topic, "partition", "offset", count(*) AS reads
FROM order_envelopes
GROUP BY topic, "partition", "offset"
HAVING count(*) >= 2
