"""A data folder: the topic dump and the stored tables, one Parquet per table.

Jobs that run against a snapshot (backfills, audits, tests) take such a folder:

* ``order_envelopes.parquet``: the topic as read by a consumer (envelope columns);
* ``loaded_order_events.parquet``: the validated event table;
* ``received_order_events.parquet``: the raw event table;
* ``consumer_offsets.parquet``: committed offsets of consumer groups;
* ``minute_sales_marts.parquet``: the per-minute sales table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderpulse.sources.topic import read_topic_dump


@dataclass(frozen=True)
class DataFolder:
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.parquet"

    @property
    def topic_path(self) -> str:
        return self.path("order_envelopes")

    @property
    def validated_path(self) -> str:
        return self.path("loaded_order_events")

    @property
    def raw_path(self) -> str:
        return self.path("received_order_events")

    @property
    def offsets_path(self) -> str:
        return self.path("consumer_offsets")

    @property
    def sales_path(self) -> str:
        return self.path("minute_sales_marts")

    def envelopes(self, spark: SparkSession) -> DataFrame:
        return read_topic_dump(spark, self.topic_path)

    def table(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))
