"""Synthetic order events with the value ranges of the live feed.

Every field is a hash of (seed, event number, field), so the output does not depend on
how Spark partitions the numbers: the same seed gives the same events at any
parallelism. Ranges: ids 1..100,000, quantity 1..5, unit price 10.00..1000.00 in whole
cents, line total = quantity x unit price, five equally likely statuses, a city from a
short list, and one event per second of event time from ``start``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.schemas import EVENT_FIELDS

# The five order statuses of the feed, equally likely.
STATUSES = ["created", "paid", "shipped", "delivered", "cancelled"]
# Invented city names, some with accents, drawn uniformly.
CITIES = ["Brackenhythe", "Glimmerton", "Marrowby", "Quillhaven", "Saltmere Quay",
          "Saint-Orvéle-sur-Brume", "Ñuqalpa", "Łavrenka", "Thûrmecé", "Embersley"]
DEFAULT_START = datetime(2026, 3, 2, 6, 0, 0, tzinfo=timezone.utc)


def _draw(seed: int, n: Column, field: str, low: int, high: int) -> Column:
    """Uniform integer in ``[low, high]`` determined by (seed, n, field)."""
    span = high - low + 1
    return F.pmod(F.xxhash64(F.lit(seed), n, F.lit(field)), F.lit(span)) + F.lit(low)


def _uuid4(seed: int, n: Column) -> Column:
    """A version-4 UUID text from the MD5 of (seed, n)."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), n.cast("string")))
    variant = F.substring(F.lit("89ab"), F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4 + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def order_events_from(numbers: DataFrame, seed: int = 0, start: datetime = DEFAULT_START,
                      events_per_second: float = 1.0) -> DataFrame:
    """The ten event fields for each event number in column ``n``."""
    n = F.col("n")
    quantity = _draw(seed, n, "quantity", 1, 5).cast("int")
    cents = _draw(seed, n, "unit_price", 1000, 100000)
    unit_price = (cents.cast("decimal(12,0)") / F.lit(100)).cast("decimal(12,2)")
    start_us = int(start.timestamp() * 1_000_000)
    step_us = int(1_000_000 / events_per_second)
    events = numbers.select(
        _uuid4(seed, n).alias("event_id"),
        _draw(seed, n, "order_id", 1, 100_000).alias("order_id"),
        _draw(seed, n, "customer_id", 1, 100_000).alias("customer_id"),
        _draw(seed, n, "product_id", 1, 100_000).alias("product_id"),
        quantity.alias("quantity"),
        unit_price.alias("unit_price"),
        (quantity.cast("decimal(10,0)") * unit_price).cast("decimal(14,2)").alias("line_total"),
        F.element_at(F.array(*map(F.lit, STATUSES)), _draw(seed, n, "status", 1, len(STATUSES)).cast("int"))
        .alias("status"),
        F.element_at(F.array(*map(F.lit, CITIES)), _draw(seed, n, "city", 1, len(CITIES)).cast("int"))
        .alias("city"),
        F.timestamp_micros(F.lit(start_us) + n * F.lit(step_us)).alias("event_time"),
    )
    return events.select(*EVENT_FIELDS)


def generate_order_events(spark: SparkSession, count: int, seed: int = 0,
                          start: datetime = DEFAULT_START,
                          partitions: int | None = None) -> DataFrame:
    """``count`` events numbered 0..count-1, as a bounded table."""
    numbers = spark.range(0, count, 1, partitions).withColumnRenamed("id", "n")
    return order_events_from(numbers, seed, start)


def stream_order_events(spark: SparkSession, events_per_second: int = 1, seed: int = 0,
                        start: datetime = DEFAULT_START) -> DataFrame:
    """An unbounded feed of events from the ``rate`` source, numbered as it emits."""
    numbers = (
        spark.readStream.format("rate")
        .option("rowsPerSecond", str(events_per_second))
        .load()
        .select(F.col("value").alias("n"))
    )
    return order_events_from(numbers, seed, start, float(events_per_second))
