from decimal import Decimal

from pyspark.sql import functions as F

from orderpulse.functions.encode import encode_events
from orderpulse.functions.events import UUID_PATTERN
from orderpulse.operators.decode import decode_envelopes
from orderpulse.schemas import EVENT_FIELDS
from orderpulse.sources.generate import CITIES, STATUSES, generate_order_events


def test_generated_events_are_repeatable_across_partitioning(spark):
    a = generate_order_events(spark, 500, seed=7, partitions=1).collect()
    b = generate_order_events(spark, 500, seed=7, partitions=6).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    c = generate_order_events(spark, 500, seed=8).collect()
    assert sorted(map(tuple, a)) != sorted(map(tuple, c))


def test_generated_events_stay_in_range(spark):
    events = generate_order_events(spark, 2000, seed=1)
    stats = events.agg(
        F.min("order_id"), F.max("order_id"), F.min("quantity"), F.max("quantity"),
        F.min("unit_price"), F.max("unit_price"), F.count_distinct("event_id"),
        F.count_if(~F.col("event_id").rlike(UUID_PATTERN)),
        F.count_if(F.col("line_total") != F.col("quantity") * F.col("unit_price")),
    ).first()
    assert 1 <= stats[0] and stats[1] <= 100_000
    assert (stats[2], stats[3]) == (1, 5)
    assert Decimal("10.00") <= stats[4] and stats[5] <= Decimal("1000.00")
    assert stats[6] == 2000 and stats[7] == 0 and stats[8] == 0
    assert {r[0] for r in events.select("status").distinct().collect()} == set(STATUSES)
    assert {r[0] for r in events.select("city").distinct().collect()} <= set(CITIES)
    assert events.where(F.substring("event_id", 15, 1) != "4").count() == 0


def test_encoded_feed_decodes_to_the_same_events(spark):
    events = generate_order_events(spark, 300, seed=3)
    messages = encode_events(events).selectExpr(
        "key", "value", "topic", "0 as partition", "cast(monotonically_increasing_id() as bigint) as offset",
        "cast(null as timestamp) as timestamp",
    )
    decoded = decode_envelopes(messages)
    assert sorted(tuple(r[f] for f in EVENT_FIELDS) for r in decoded.collect()) == \
        sorted(tuple(r) for r in events.collect())
    assert decoded.where(F.col("message_key") != F.col("order_id").cast("string")).count() == 0
