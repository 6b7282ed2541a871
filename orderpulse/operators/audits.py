"""Audits and reports over the topic and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.events import event_key
from orderpulse.schemas import RAW_TABLE_NAME, VALIDATED_TABLE_NAME


def line_total_mismatches(valid: DataFrame) -> DataFrame:
    """Events whose line total differs from quantity x unit price, exactly in decimal
    (no rounding is forgiven)."""
    expected = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(23,2)")
    return (
        valid.withColumn("expected_total", expected)
        .where(F.col("line_total") != F.col("expected_total"))
        .select(
            "kafka_topic",
            "kafka_partition",
            "kafka_offset",
            "event_id",
            "quantity",
            "unit_price",
            "line_total",
            "expected_total",
            (F.col("line_total") - F.col("expected_total")).cast("decimal(24,2)").alias("difference"),
        )
    )


# Committed-offset rows (one per group and topic partition) broadcast to the topic scan
# when there are at most this many; beyond, the join shuffles.
BROADCAST_OFFSETS_LIMIT = 100_000


def consumer_lag(offsets: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Per committed partition: end of the topic, offset lag and messages pending.

    ``offsets`` has one row per group and topic partition; when that is small (checked)
    it is broadcast so the topic is filtered map-side.
    """
    ends = envelopes.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    committed = offsets.select("group_id", "topic", "partition", "committed_offset")
    if committed.count() <= BROADCAST_OFFSETS_LIMIT:
        committed = F.broadcast(committed)
    pending = (
        envelopes.select("topic", "partition", "offset")
        .join(committed, ["topic", "partition"])
        .where(F.col("offset") >= F.col("committed_offset"))
        .select("group_id", "topic", "partition", "offset")
        .distinct()
        .groupBy("group_id", "topic", "partition")
        .agg(F.count(F.lit(1)).alias("pending"))
    )
    lag = F.greatest(F.col("end_offset") - F.col("committed_offset"), F.lit(0))
    return (
        offsets.join(ends, ["topic", "partition"], "left")
        .join(pending, ["group_id", "topic", "partition"], "left")
        .select(
            "group_id",
            "topic",
            "partition",
            "committed_offset",
            "end_offset",
            F.when(F.col("end_offset").isNotNull(), lag).alias("offset_lag"),
            F.coalesce(F.col("pending"), F.lit(0)).cast("long").alias("pending"),
        )
    )


def ingest_reconciliation(raw: DataFrame, validated: DataFrame) -> DataFrame:
    """Events stored by only one ingest path, or by both at different positions."""
    r = raw.select(
        event_key(F.col("event_id")).alias("event_id"),
        F.col("kafka_topic").alias("raw_topic"),
        F.col("kafka_partition").alias("raw_partition"),
        F.col("kafka_offset").alias("raw_offset"),
        F.lit(True).alias("_in_raw"),
    )
    v = validated.select(
        event_key(F.col("event_id")).alias("event_id"),
        F.col("kafka_topic").alias("validated_topic"),
        F.col("kafka_partition").alias("validated_partition"),
        F.col("kafka_offset").alias("validated_offset"),
        F.lit(True).alias("_in_validated"),
    )
    joined = r.join(v, "event_id", "full_outer")
    same_position = (
        F.col("raw_topic").eqNullSafe(F.col("validated_topic"))
        & F.col("raw_partition").eqNullSafe(F.col("validated_partition"))
        & F.col("raw_offset").eqNullSafe(F.col("validated_offset"))
    )
    verdict = (
        F.when(F.col("_in_validated").isNull(), F.lit("raw_only"))
        .when(F.col("_in_raw").isNull(), F.lit("validated_only"))
        .when(~same_position, F.lit("moved"))
    )
    return (
        joined.withColumn("verdict", verdict)
        .where(F.col("verdict").isNotNull())
        .select(
            "event_id",
            "raw_partition",
            "raw_offset",
            "validated_partition",
            "validated_offset",
            "verdict",
        )
    )


def partition_load(envelopes: DataFrame) -> DataFrame:
    """Load per topic partition: messages, distinct positions, distinct keys, keyless
    messages, and the busiest key's messages and share (ties go to the greatest key).

    Counting per (partition, key) first is a map-side combined aggregate, so a key that
    carries a large share of the topic collapses to one row per task before the shuffle.
    """
    per_key = envelopes.groupBy("topic", "partition", "key").agg(
        F.count(F.lit(1)).alias("_messages")
    )
    keys = per_key.groupBy("topic", "partition").agg(
        F.sum("_messages").cast("long").alias("messages"),
        F.count("key").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("_messages"))), F.lit(0))
        .cast("long").alias("keyless_messages"),
        F.max_by(
            F.col("key"),
            F.when(F.col("key").isNotNull(), F.struct(F.col("_messages"), F.col("key"))),
        ).alias("_top_key"),
        F.max(F.when(F.col("key").isNotNull(), F.col("_messages"))).alias("top_key_messages"),
    )
    positions = (
        envelopes.select("topic", "partition", "offset").distinct()
        .groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("positions"))
    )
    return keys.join(positions, ["topic", "partition"]).select(
        "topic",
        "partition",
        "messages",
        "positions",
        "distinct_keys",
        "keyless_messages",
        F.make_valid_utf8(F.col("_top_key").cast("string")).alias("top_key"),
        F.coalesce(F.col("top_key_messages"), F.lit(0)).cast("long").alias("top_key_messages"),
        (F.coalesce(F.col("top_key_messages"), F.lit(0)) / F.col("messages")).alias("top_key_share"),
    )


def table_row_counts(raw: DataFrame, validated: DataFrame) -> DataFrame:
    """Rows of the raw and the validated event table."""
    def count_of(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )

    return count_of(raw, RAW_TABLE_NAME).unionByName(count_of(validated, VALIDATED_TABLE_NAME))


def batch_row_counts(validated: DataFrame) -> DataFrame:
    """Rows written per ingest micro-batch, with the batch's first and last load time."""
    return validated.groupBy("spark_batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def latest_windows(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest windows of the sales table (a top-k, planned as one ordered
    take with a per-task heap)."""
    return sales.orderBy(F.col("window_start").desc()).limit(n)
