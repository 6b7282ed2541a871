"""Lateness: events that reached the topic late, and events the sales stream drops.

The minute sales stream watermarks valid paid events at 2 minutes. Spark filters late
rows with the watermark of the *previous* micro-batch, which itself was computed from
the batches before that one; a row is dropped when its window ends at or before that
watermark. Which rows are dropped therefore depends on the batch boundaries.

Here micro-batches are modelled as consecutive slices of broker time of a fixed width
(the trigger interval of a live stream, or the segments of a replay), which makes the
drop set a deterministic batch computation: one aggregate per slice, a running maximum
over the slices, and a join back on the slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.schemas import WATERMARK_DELAY_SECONDS, WINDOW_WIDTH


def lateness_seconds():
    return (F.unix_micros(F.col("kafka_timestamp")) - F.unix_micros(F.col("event_time"))) / F.lit(
        1_000_000.0
    )


def late_arrivals(decoded: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Messages that reached the topic more than ``delay_seconds`` after their event
    time (exactly the delay is not late; an event time after broker time never is)."""
    return (
        decoded.where(F.col("event_time").isNotNull())
        .withColumn("lateness_seconds", lateness_seconds())
        .where(F.col("lateness_seconds") > F.lit(float(delay_seconds)))
        .select(
            "kafka_topic",
            "kafka_partition",
            "kafka_offset",
            "event_id",
            "status",
            "event_time",
            "kafka_timestamp",
            "lateness_seconds",
        )
    )


def micro_batch(width_seconds: int):
    """Slice of broker time a message falls in, as the slice's start."""
    width_us = F.lit(width_seconds * 1_000_000)
    return F.timestamp_micros(
        F.floor(F.unix_micros(F.col("kafka_timestamp")) / width_us).cast("long") * width_us
    )


def _reaches_watermark(paid_condition: Column) -> Column:
    return paid_condition & F.col("event_time").isNotNull()


def watermark_drops(decoded: DataFrame, paid_condition: Column, width_seconds: int,
                    delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Qualifying paid events the sales stream drops as late, batch by batch.

    ``decoded`` is every message read (any message makes a micro-batch);
    ``paid_condition`` selects the rows that reach the watermark (the sales filter).
    Output: the dropped rows with their window, the micro-batch they arrived in and
    the watermark that dropped them.
    """
    batch = micro_batch(width_seconds)
    delay_us = delay_seconds * 1_000_000
    qualifies = _reaches_watermark(paid_condition)
    # One row per slice of broker time that holds any message, with the latest
    # qualifying event time in it: bounded by the time span, not the data volume.
    slices = decoded.groupBy(batch.alias("micro_batch")).agg(
        F.max(F.when(qualifies, F.col("event_time"))).alias("_max_event_time")
    )
    order = Window.orderBy("micro_batch")
    running = Window.orderBy("micro_batch").rowsBetween(Window.unboundedPreceding, 0)
    marks = (
        slices.withColumn("_seen_max", F.max("_max_event_time").over(running))
        .withColumn("_late_from", F.lag("_seen_max", 2).over(order))
        .select(
            "micro_batch",
            F.timestamp_micros(F.unix_micros(F.col("_late_from")) - F.lit(delay_us))
            .alias("watermark"),
        )
        .where(F.col("watermark").isNotNull())
    )
    paid = decoded.where(qualifies)
    windowed = paid.select(
        "*",
        batch.alias("micro_batch"),
        F.window(F.col("event_time"), WINDOW_WIDTH).alias("_w"),
    )
    return (
        windowed.join(marks, "micro_batch")
        .where(F.col("_w.end") <= F.col("watermark"))
        .select(
            "kafka_topic",
            "kafka_partition",
            "kafka_offset",
            "kafka_timestamp",
            "event_id",
            "order_id",
            "quantity",
            "line_total",
            "event_time",
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            "micro_batch",
            "watermark",
        )
    )
