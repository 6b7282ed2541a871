"""Readers of the order-event topic: Kafka, or an offline dump with the same columns.

Every reader yields the envelope schema (key, value, topic, partition, offset,
timestamp), so the same decoding and jobs run on a live topic, a bounded backfill or a
Parquet dump.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.schemas import DEFAULT_TOPIC, ENVELOPE_SCHEMA

_GLOB_CHARS = set("*?[]{}")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a bounded input over at least ``min_partitions`` tasks (default: the
    session's parallelism) when its scan yields fewer, e.g. one large row group.

    Decoding JSON is the costly step of every job, so it should run on every core. A
    scan that already has enough partitions, as any large topic dump does, is left
    alone and costs no shuffle.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except PySparkNotImplementedError:
        return df  # a Spark Connect session exposes no partition count; keep the scan
    if partitions >= target:
        return df
    return df.repartition(target)


def rebalanced(batch: DataFrame) -> DataFrame:
    """Deal a batch's messages evenly over tasks of the session's advisory size.

    A large backlog gets more tasks, not larger ones, and a large row group or a hot topic
    partition is split. The batch is read once, so what is observed of it counts once.
    """
    return batch.hint("rebalance")


def read_topic_dump(spark: SparkSession, path: str) -> DataFrame:
    """Bounded read of a Parquet dump of the topic (file, directory or glob)."""
    return spread(spark.read.schema(ENVELOPE_SCHEMA).parquet(path))


def watch_path(path: str) -> str:
    """A path a file stream can watch: directories and globs as they are, and a single
    file through a glob that matches only that file."""
    if any(ch in _GLOB_CHARS for ch in path) or path.endswith("/"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stream_topic_dump(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The topic dump as a stream from its earliest file, in file order.

    Each file is read once; a checkpoint remembers which. ``max_files_per_trigger`` and
    ``max_bytes_per_trigger`` bound how much a micro-batch takes, so a large backlog is
    worked off in batches of bounded size.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(watch_path(path))


def kafka_options(servers: str, topic: str = DEFAULT_TOPIC) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "subscribe": topic}


EARLIEST, LATEST = -2, -1


def offsets_json(known: dict[tuple[str, int], int], partitions: dict[str, int], default: int) -> str:
    """Offsets as Kafka readers take them, which want every partition named; ``partitions`` tells how many a topic has."""
    return json.dumps({topic: {str(p): known.get((topic, p), default) for p in range(count)} for topic, count in partitions.items()})


def starting_offsets_json(committed: dict[tuple[str, int], int], partitions: dict[str, int]) -> str:
    """``startingOffsets`` from a group's committed offsets; partitions without one start at the earliest.

    Without ``partitions`` all start at the earliest offset.
    """
    return offsets_json(committed, partitions, EARLIEST) if partitions else "earliest"


def stream_kafka(spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC,
                 starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The live topic as a stream. Needs the Spark Kafka connector on the classpath."""
    reader = spark.readStream.format("kafka").options(**kafka_options(servers, topic))
    reader = reader.option("startingOffsets", starting_offsets)
    # Split large topic partitions (one key can make a partition hot) over more tasks.
    reader = reader.option("minPartitions", str(spark.sparkContext.defaultParallelism))
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*ENVELOPE_SCHEMA.fieldNames())


def read_kafka_range(spark: SparkSession, servers: str, topic: str,
                     start: dict[int, int], end: dict[int, int], partitions: int | None = None) -> DataFrame:
    """Bounded read of a live topic between per-partition offsets (end exclusive).

    ``partitions`` is the topic's partition count, needed where ``start`` or ``end`` leaves some out.
    """
    def offsets(spec: dict[int, int], missing: int, default: str) -> str:
        if not spec:
            return default
        return offsets_json({(topic, p): o for p, o in spec.items()}, {topic: partitions or max(spec) + 1}, missing)

    return (
        spark.read.format("kafka")
        .options(**kafka_options(servers, topic))
        .option("startingOffsets", offsets(start, EARLIEST, "earliest"))
        .option("endingOffsets", offsets(end, LATEST, "latest"))
        .load()
        .select(*ENVELOPE_SCHEMA.fieldNames())
    )


def offset_range_condition(start: dict[int, int] | None, end: dict[int, int] | None,
                           topic: str = DEFAULT_TOPIC) -> Column:
    """Rows of ``topic`` whose offset lies in its partition's ``[start, end)`` range.

    A partition missing from ``start`` begins at its first offset, one missing from
    ``end`` runs to its last. The predicate is a plain disjunction of comparisons, so
    it reaches the Parquet scan and prunes row groups by offset statistics.
    """
    start = start or {}
    end = end or {}
    listed = sorted(set(start) | set(end))
    clauses = []
    for p in listed:
        clause = F.col("partition") == F.lit(p)
        if p in start:
            clause = clause & (F.col("offset") >= F.lit(start[p]))
        if p in end:
            clause = clause & (F.col("offset") < F.lit(end[p]))
        clauses.append(clause)
    others = ~F.col("partition").isin(listed) if listed else F.lit(True)
    clauses.append(others)
    in_range = reduce(lambda a, b: a | b, clauses)
    return (F.col("topic") == F.lit(topic)) & in_range


def offset_range(envelopes: DataFrame, start: dict[int, int] | None,
                 end: dict[int, int] | None, topic: str = DEFAULT_TOPIC) -> DataFrame:
    return envelopes.where(offset_range_condition(start, end, topic))


def from_committed(envelopes: DataFrame, committed: dict[tuple[str, int], int]) -> DataFrame:
    """Messages at or after each partition's committed offset; all messages of a
    partition without one."""
    if not committed:
        return envelopes
    clauses = [
        (F.col("topic") == F.lit(t)) & (F.col("partition") == F.lit(p))
        & (F.col("offset") >= F.lit(o))
        for (t, p), o in sorted(committed.items())
    ]
    known = reduce(lambda a, b: a | b, [
        (F.col("topic") == F.lit(t)) & (F.col("partition") == F.lit(p))
        for (t, p) in sorted(committed)
    ])
    return envelopes.where(reduce(lambda a, b: a | b, clauses) | ~known)
