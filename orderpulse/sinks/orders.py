"""The table of orders: one current row per order, kept up from its events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderpulse.schemas import PAID_STATUS, POSITION_COLUMNS, VALIDATED_TABLE_SCHEMA
from orderpulse.sinks.ledger import latest_per_key, latest_versions, written_after
from orderpulse.sinks.merged import MergedLog
from orderpulse.sinks.tables import EventTable

# The latest event of an order: compared by event time, then by arrival.
LATEST_SCHEMA = T.StructType([
    VALIDATED_TABLE_SCHEMA[name]
    for name in ["event_time", "kafka_timestamp", *POSITION_COLUMNS, "status", "city"]
])
ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("latest", LATEST_SCHEMA),
    T.StructField("first_event_time", T.TimestampType()),
    T.StructField("events_count", T.LongType()),
    T.StructField("paid_total", T.DecimalType(18, 2)),
])


def order_parts(events: DataFrame) -> DataFrame:
    """Each event as the state of an order that has only this event."""
    paid = F.when(F.col("status") == PAID_STATUS, F.col("line_total")).otherwise(F.lit(0))
    return events.select(
        "order_id",
        F.struct(*LATEST_SCHEMA.fieldNames()).alias("latest"),
        F.col("event_time").alias("first_event_time"),
        F.lit(1).cast("long").alias("events_count"),
        paid.cast("decimal(18,2)").alias("paid_total"),
    )


def merge_orders(parts: DataFrame) -> DataFrame:
    """One row per order from the states of its parts, in any order and grouping."""
    return parts.groupBy("order_id").agg(
        F.max("latest").alias("latest"),
        F.min("first_event_time").alias("first_event_time"),
        F.sum("events_count").alias("events_count"),
        F.sum("paid_total").cast("decimal(18,2)").alias("paid_total"),
    )


class OrderTable:
    """Current state per order: the latest version that any batch wrote."""

    def __init__(self, spark: SparkSession, root: str):
        self.changes = MergedLog(spark, root, ORDER_SCHEMA, shrink=lambda rows: latest_versions(rows, ["order_id"])).ensure()

    def add_events(self, events: DataFrame, run: int, batch: int) -> None:
        """Bring the orders of new ``events`` up to date; a replayed batch rewrites its own versions."""
        new = merge_orders(order_parts(events))
        touched = self.changes.read_excluding(run, batch).join(new.select("order_id"), "order_id", "left_semi")
        before = latest_per_key(touched, ["order_id"])
        self.changes.write(merge_orders(before.unionByName(new)), run, batch)

    def catch_up(self, events: EventTable, run: int, batch: int) -> None:
        """Add every event stored after the last batch that reached this table, as batch (run, batch)."""
        new = written_after(events.rows.read(), self.changes, run, batch)
        if not new.isEmpty():
            self.add_events(new, run, batch)

    def read(self) -> DataFrame:
        return latest_per_key(self.changes.read(), ["order_id"]).select(
            "order_id", "latest.status", "latest.city", "first_event_time",
            F.col("latest.event_time").alias("last_event_time"), "events_count", "paid_total",
        )
