"""Reports over the stored event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderpulse.operators import audits
from orderpulse.plans.data import DataFolder


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw and the validated event tables."""
    folder = DataFolder(data_dir)
    return audits.table_row_counts(
        folder.table(spark, "received_order_events"),
        folder.table(spark, "loaded_order_events"),
    )


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written per ingest micro-batch, with first and last load time."""
    return audits.batch_row_counts(DataFolder(data_dir).table(spark, "loaded_order_events"))


def raw_validated_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events stored by only one reader, or by both at different positions."""
    folder = DataFolder(data_dir)
    return audits.ingest_reconciliation(
        folder.table(spark, "received_order_events"),
        folder.table(spark, "loaded_order_events"),
    )
