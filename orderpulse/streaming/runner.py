"""Running streaming queries to the end of the available input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderpulse.sources.topic import stream_topic_dump

AVAILABLE_NOW = {"availableNow": True}
# Messages per file when a topic dump is written in slices.
ROWS_PER_FILE = 250_000


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until every query has finished; re-raise the first failure."""
    failure = None
    for query in queries:
        try:
            query.awaitTermination()
        except Exception as error:  # keep waiting for the others, then report
            failure = failure or error
    if failure is not None:
        raise failure


def broker_time_slices(envelopes: DataFrame, width_seconds: int) -> list:
    """Start times of the non-empty slices of broker time, in order.

    One value per slice, so the list is bounded by the time span of the topic.
    """
    width_us = width_seconds * 1_000_000
    start = F.floor(F.unix_micros(F.col("timestamp")) / F.lit(width_us)).cast("long") * F.lit(width_us)
    rows = envelopes.select(start.alias("s")).distinct().orderBy("s").collect()
    return [r["s"] for r in rows]


def replay_in_slices(spark: SparkSession, envelopes: DataFrame, folder: str,
                     width_seconds: int,
                     start_query: Callable[[DataFrame, int], StreamingQuery | None]) -> int:
    """Replay a topic dump as a stream, one slice of broker time per run.

    Each slice is written under ``folder`` and the query is started on the folder with
    ``start_query(stream, slice_index)``; its checkpoint makes every run read only the
    new slice, so each slice becomes one micro-batch, in broker-time order. Returns the
    number of slices.
    """
    width_us = width_seconds * 1_000_000
    slices = broker_time_slices(envelopes, width_seconds)
    for i, start in enumerate(slices):
        first, after = F.timestamp_micros(F.lit(start)), F.timestamp_micros(F.lit(start + width_us))
        in_slice = (F.col("timestamp") >= first) & (F.col("timestamp") < after)
        envelopes.where(in_slice).write.parquet(f"{folder}/slice={i:06d}")
        query = start_query(stream_topic_dump(spark, f"{folder}/*/*.parquet"), i)
        if query is not None:
            query.awaitTermination()
    return len(slices)


def slices_as_batches(spark: SparkSession, envelopes: DataFrame, folder: str, width_seconds: int) -> DataFrame:
    """A topic dump as a stream that takes one slice of broker time per micro-batch, in one run.

    Slices are written under ``folder`` one after the other, each as equally many files; a file
    stream takes files in the order in which they were written.
    """
    width_us = width_seconds * 1_000_000
    start = F.unix_micros("timestamp") - F.pmod(F.unix_micros("timestamp"), F.lit(width_us))
    slices = envelopes.groupBy(start.alias("start")).count().orderBy("start").collect()  # bounded by the time span
    counts = [r["count"] for r in slices]
    # As many files as the largest slice needs, but a thousand messages or more for each of the smallest, so that none stays empty.
    files = min(-(-max(counts, default=1) // ROWS_PER_FILE), 1 + min(counts, default=0) // 1000)
    for i, row in enumerate(slices):
        first, after = F.timestamp_micros(F.lit(row["start"])), F.timestamp_micros(F.lit(row["start"] + width_us))
        rows = envelopes.where((F.col("timestamp") >= first) & (F.col("timestamp") < after))
        rows.repartition(files).write.parquet(f"{folder}/slice={i:06d}")
    return stream_topic_dump(spark, f"{folder}/*/*.parquet", max_files_per_trigger=files)
