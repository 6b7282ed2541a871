"""A lasting copy of the topic: every message once, unchanged, in one folder per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderpulse.operators.dedup import distinct_positions
from orderpulse.schemas import ENVELOPE_SCHEMA
from orderpulse.sinks.ledger import BatchLog

POSITION = ["topic", "partition", "offset"]
# Hours since 1970-01-01 00:00 UTC, so folder names do not depend on a time zone.
HOUR = "epoch_hour"


class TopicArchive:
    """Messages by UTC hour of their broker time, unique by position."""

    def __init__(self, spark: SparkSession, root: str):
        schema = T.StructType([*ENVELOPE_SCHEMA.fields, T.StructField(HOUR, T.LongType())])
        self.log = BatchLog(spark, root, schema, divided_by=(HOUR,)).ensure()

    def read(self) -> DataFrame:
        return self.log.read().select(*ENVELOPE_SCHEMA.fieldNames(), HOUR)

    def add(self, envelopes: DataFrame, run: int, batch: int) -> None:
        """Archive the messages whose position is not archived yet.

        Copies of a position carry the same broker time, so only the hours that the batch
        touches are searched for them.
        """
        hour = F.floor(F.unix_seconds("timestamp") / 3600).cast("long")
        messages = distinct_positions(envelopes).withColumn(HOUR, hour)
        touched = [r[HOUR] for r in envelopes.select(hour.alias(HOUR)).distinct().collect()]
        if not touched:
            return
        archived = self.log.read_excluding(run, batch).where(F.col(HOUR).isin(touched)).select(*POSITION)
        fresh = messages.join(archived, POSITION, "left_anti")
        self.log.write(fresh.hint("rebalance", HOUR), run, batch)

    def hourly_report(self) -> DataFrame:
        """Messages, offsets and payload bytes per hour, topic and partition."""
        counted = self.read().groupBy(HOUR, "topic", "partition").agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count_if(F.col("value").isNull()).alias("null_payloads"),
            F.sum(F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")).alias("payload_bytes"),
        )
        return counted.select(
            F.timestamp_seconds(F.col(HOUR) * 3600).alias("archive_hour"), "topic", "partition", "messages",
            "first_offset", "last_offset",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing_offsets"),
            "null_payloads", "payload_bytes",
        )
