"""The stored tables: event tables, the sales table, rejects and group offsets.

Each is a :class:`~orderpulse.sinks.merged.MergedLog` over an optional read-only base
table, so every write is one partition commit, replays overwrite their own batch, and
older batches are merged as the table grows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderpulse.functions.events import event_key
from orderpulse.operators.dedup import EVENT_KEY, first_wins, key_ranges, offset_ranges, stored_keys_near
from orderpulse.operators.sales import flatten_window
from orderpulse.schemas import (
    OFFSETS_SCHEMA,
    POSITION_COLUMNS,
    RAW_TABLE_SCHEMA,
    REJECTS_SCHEMA,
    SALES_FIGURES,
    SALES_TABLE_COLUMNS,
    SALES_TABLE_SCHEMA,
    VALIDATED_TABLE_SCHEMA,
    WINDOW_KEY,
)
from orderpulse.sinks.ledger import RUN, latest_per_key, latest_versions, with_base
from orderpulse.sinks.merged import KEY, PLACE, MergedLog

OFFSETS_KEY = ["group_id", "topic", "partition"]
_ID_SCHEMA = T.StructType([T.StructField("max_id", T.LongType())])
# Largest batch whose keys are broadcast to probe the stored table without shuffling
# it; larger batches (a big backfill) use shuffled anti-joins instead.
BROADCAST_BATCH_KEYS = 2_000_000
# Rows per written file: a batch of n rows is written as ceil(n / ROWS_PER_FILE) files,
# so small micro-batches make one file and large backfills still write in parallel.
ROWS_PER_FILE = 1_000_000


# Offsets of so many neighbouring messages have their keys in one place.
OFFSET_BLOCK = 4096


def _id_key() -> list[Column]:
    return [event_key(F.col("event_id")).alias(KEY), F.hash(event_key(F.col("event_id"))).alias(PLACE)]


def _position_key() -> list[Column]:
    block = F.floor(F.col("kafka_offset") / OFFSET_BLOCK)
    return [F.concat_ws("/", *POSITION_COLUMNS).alias(KEY), F.hash("kafka_topic", "kafka_partition", block).alias(PLACE)]


def taken_keys(rows: DataFrame) -> DataFrame:
    """The event ids and the source positions that stored rows hold, as keys of one list."""
    return rows.select(*_id_key()).unionByName(rows.select(*_position_key())).where(F.col(KEY).isNotNull())


def _files_for(rows: int) -> int:
    return max(1, -(-rows // ROWS_PER_FILE))


class EventTable:
    """An append-only event table, unique by event id and by source position.

    New rows only enter through :meth:`insert_if_absent`, which skips any row that
    collides with a stored row or an earlier row on either key. A batch reads the keys of
    recent batches and, of all older rows, only the key files that its own keys fall into.
    Surrogate ids come from a small id log (the highest id of each batch), so allocating
    them never scans the table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 base_path: str | None = None):
        self.spark = spark
        self.schema = schema
        self.base_path = base_path
        self.rows = MergedLog(spark, f"{root}/rows", schema, order=POSITION_COLUMNS, keys=taken_keys, before=self._base).ensure()
        self.ids = MergedLog(spark, f"{root}/ids", _ID_SCHEMA, shrink=lambda ids: ids.orderBy(F.desc("max_id")).limit(1)).ensure()
        self._base_max_id: int | None = None

    def read(self) -> DataFrame:
        return with_base(self.spark, self.base_path, self.rows).drop(RUN, "batch")

    def last_run(self) -> int:
        return self.rows.last_run()

    def _base(self) -> DataFrame | None:
        if self.base_path is None:
            return None
        return self.spark.read.parquet(self.base_path).select(*self.schema.fieldNames())

    def stored_before(self, run: int, batch: int) -> DataFrame:
        """The table as it stood before batch (run, batch) was written."""
        logged = self.rows.read_excluding(run, batch).drop(RUN, "batch")
        base = self._base()
        return logged if base is None else base.unionByName(logged)

    def _keys_near(self, slim: DataFrame, run: int, batch: int, near: Column) -> tuple[DataFrame, DataFrame]:
        """The stored positions and event ids that collide with a batch of bounded size."""
        recent = self.rows.open_excluding(run, batch).drop(RUN, "batch")
        base = None if self.rows.segments else self._base()  # segments list the keys of the base
        recent = (recent if base is None else base.unionByName(recent)).where(F.col("event_id").isNotNull())
        positions, ids = stored_keys_near(slim, recent, near)
        if self.rows.segments:
            wanted = slim.select(*POSITION_COLUMNS, *_position_key()).distinct()
            positions = positions.unionByName(self.rows.merged_keys(wanted).select(*POSITION_COLUMNS))
            ids = ids.unionByName(self.rows.merged_keys(slim.select(*_id_key()).distinct()).select(F.col(KEY).alias(EVENT_KEY)))
        return positions, ids

    def _next_id(self, run: int, batch: int) -> int:
        if self._base_max_id is None:
            base_max = None
            if self.base_path is not None:
                base_max = self.spark.read.parquet(self.base_path).agg(F.max("id")).first()[0]
            self._base_max_id = -1 if base_max is None else int(base_max)
        logged = self.ids.read_excluding(run, batch).agg(F.max("max_id")).first()[0]
        return max(self._base_max_id, -1 if logged is None else int(logged)) + 1

    def insert_if_absent(self, candidates: DataFrame, run: int, batch: int,
                         stamps: dict[str, Column], ranges: list | None = None) -> int:
        """Add the rows of ``candidates`` that first-wins insertion accepts.

        ``stamps`` gives the columns set at write time (batch id, load time); ``ranges``
        may pass the candidates' per-partition offset ranges and row counts when the
        caller has them. Returns the number of rows written.
        """
        needed = set(self.schema.fieldNames()) | {"kafka_timestamp"}
        slim = candidates.select(*[c for c in candidates.columns if c in needed])
        self.rows.merge_before(run, batch)
        ranges = key_ranges(slim) if ranges is None else ranges
        near = offset_ranges(slim, ranges)
        if sum(r["rows"] for r in ranges) <= BROADCAST_BATCH_KEYS:
            fresh = first_wins(slim, *self._keys_near(slim, run, batch, near))
        else:
            stored = self.stored_before(run, batch).where(F.col("event_id").isNotNull())
            fresh = first_wins(slim, stored.where(near), stored.select(event_key(F.col("event_id")).alias(EVENT_KEY)))
        first_id = self._next_id(run, batch)
        # The upper bits of this number are the partition, the lower ones count its rows.
        placed = fresh.withColumn("_place", F.monotonically_increasing_id()).persist()
        part = F.shiftright("_place", 33)
        try:
            before, count = [], 0
            for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
                before += [F.lit(row["part"]), F.lit(first_id + count)]
                count += row["count"]
            if count:
                # Ids are taken before they are used, so a stop in between never lets them repeat.
                self.ids.write(self.spark.createDataFrame([(first_id + count - 1,)], _ID_SCHEMA), run, batch)
                rows = placed.withColumn("id", F.create_map(*before)[part] + F.col("_place").bitwiseAND((1 << 33) - 1))
                for name, value in stamps.items():
                    rows = rows.withColumn(name, value)
                rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
                self.rows.write(rows.coalesce(_files_for(count)), run, batch)
            return count
        finally:
            placed.unpersist()


def raw_event_table(spark: SparkSession, root: str, base_path: str | None = None) -> EventTable:
    return EventTable(spark, root, RAW_TABLE_SCHEMA, base_path)


def validated_event_table(spark: SparkSession, root: str,
                          base_path: str | None = None) -> EventTable:
    return EventTable(spark, root, VALIDATED_TABLE_SCHEMA, base_path)


class SalesTable:
    """The per-minute sales table, keyed by (window_start, window_end).

    Each upsert writes the batch's windows as one partition; the table is the latest
    row per window over the base and all batches, so matched windows are replaced and
    the rest stay as they were.
    """

    def __init__(self, spark: SparkSession, root: str, base_path: str | None = None):
        self.spark = spark
        self.base_path = base_path
        self.changes = MergedLog(spark, f"{root}/changes", SALES_TABLE_SCHEMA).ensure()

    def read(self) -> DataFrame:
        rows = with_base(self.spark, self.base_path, self.changes)
        return latest_per_key(rows, WINDOW_KEY).select(*SALES_TABLE_COLUMNS)

    def last_run(self) -> int:
        return self.changes.last_run()

    def changelog(self) -> DataFrame:
        """Every written version of every window, with its run and batch."""
        return self.changes.read()

    def upsert(self, figures: DataFrame, run: int, batch: int) -> None:
        """Replace or insert the windows of ``figures`` in one partition commit."""
        stamped = figures.select(
            *SALES_FIGURES,
            F.lit(batch).cast("long").alias("spark_batch_id"),
            F.current_timestamp().alias("loaded_at"),
        )
        self.changes.write(stamped, run, batch)


def upsert_window_batch(table: SalesTable, batch_df: DataFrame, run: int, batch: int) -> int:
    """Sink of one update-mode batch of window aggregates.

    The batch is materialized once (a stateful batch must be consumed in full) and the
    write is skipped when it is empty.
    """
    figures = flatten_window(batch_df).persist()
    try:
        n = figures.count()
        if n:
            table.upsert(figures.coalesce(_files_for(n)), run, batch)
        return n
    finally:
        figures.unpersist()


class RejectsTable:
    """Messages set aside, with position, payload text and the first failed rule."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = MergedLog(spark, root, REJECTS_SCHEMA).ensure()

    def write(self, rejects: DataFrame, run: int, batch: int) -> None:
        self.log.write(rejects, run, batch)

    def read(self) -> DataFrame:
        return self.log.read().drop(RUN, "batch").distinct()


_OUTCOME_SCHEMA = T.StructType([
    T.StructField("outcome", T.StringType()),
    T.StructField("rows", T.LongType()),
])


class OutcomeLog:
    """Messages per ingest outcome, written with each batch: inserted,
    duplicate_skipped or invalid. A replayed batch rewrites its own counts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = MergedLog(spark, root, _OUTCOME_SCHEMA).ensure()

    def write(self, counts: dict[str, int], run: int, batch: int) -> None:
        rows = self.spark.createDataFrame(sorted(counts.items()), _OUTCOME_SCHEMA)
        self.log.write(rows, run, batch)

    def totals(self) -> DataFrame:
        return self.log.read().groupBy("outcome").agg(F.sum("rows").cast("long").alias("rows"))


class IngestMetrics:
    """What became of the messages of each micro-batch, one row per batch; a replay rewrites its row."""

    SCHEMA = T.StructType([
        T.StructField("first_message", T.TimestampType()),
        *[T.StructField(name, T.LongType()) for name in ("rows_read", "filtered", "rejected", "duplicate_skipped", "inserted")],
    ])

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = MergedLog(spark, root, self.SCHEMA).ensure()

    def write(self, counts: tuple, run: int, batch: int) -> None:
        self.log.write(self.spark.createDataFrame([counts], self.SCHEMA), run, batch)

    def read(self) -> DataFrame:
        return self.log.read()


class GroupOffsets:
    """Committed progress of consumer groups: the next offset to read per partition."""

    def __init__(self, spark: SparkSession, root: str, base_path: str | None = None):
        self.spark = spark
        self.base_path = base_path
        self.log = MergedLog(spark, root, OFFSETS_SCHEMA, shrink=lambda rows: latest_versions(rows, OFFSETS_KEY)).ensure()

    def read(self) -> DataFrame:
        rows = with_base(self.spark, self.base_path, self.log)
        return latest_per_key(rows, OFFSETS_KEY)

    def committed(self, group: str) -> dict[tuple[str, int], int]:
        """Committed offsets of one group. The result has one entry per topic
        partition, so it is bounded by the topic's partition count."""
        rows = self.read().where(F.col("group_id") == group).collect()
        return {(r["topic"], int(r["partition"])): int(r["committed_offset"]) for r in rows}

    def starting(self, group: str, checkpoint: str) -> dict[tuple[str, int], int]:
        """The offsets that a checkpoint's first start found committed.

        They are stored next to the checkpoint and used on every restart from it: messages
        that the stream has yet to deliver stay unread even if later ones were committed.
        """
        path = checkpoint.rstrip("/") + "_start"
        schema = "topic string, partition int, committed_offset long"
        try:
            rows = self.spark.read.schema(schema).json(path).collect()
            return {(r["topic"], r["partition"]): r["committed_offset"] for r in rows}
        except AnalysisException:
            found = self.committed(group)
            rows = [(topic, partition, offset) for (topic, partition), offset in found.items()]
            self.spark.createDataFrame(rows, schema).coalesce(1).write.json(path)
            return found

    def commit(self, group: str, read_rows: DataFrame, run: int, batch: int) -> None:
        """Record, per partition, the offset after the last message read."""
        progress = read_rows.groupBy(
            F.col("kafka_topic").alias("topic"), F.col("kafka_partition").alias("partition")
        ).agg((F.max("kafka_offset") + 1).alias("committed_offset"))
        self.log.write(
            progress.select(
                F.lit(group).alias("group_id"),
                "topic",
                "partition",
                "committed_offset",
                F.current_timestamp().alias("committed_at"),
            ),
            run,
            batch,
        )


class HeldProgress:
    """Keeps a bounded run's progress back until all of its input has been read.

    Files of a topic dump may hold a partition's offsets in any order, so an offset read
    says nothing about earlier ones until the last file is done. Stands in for
    :class:`GroupOffsets` where batches commit; one entry per topic partition.
    """

    def __init__(self, offsets: GroupOffsets):
        self.offsets = offsets
        self.read: dict[tuple[str, int], tuple] = {}
        self.last: tuple | None = None

    def commit(self, group: str, read_rows: DataFrame, run: int, batch: int) -> None:
        rows = read_rows.groupBy("kafka_topic", "kafka_partition").agg(F.max("kafka_offset").alias("offset")).collect()
        for r in rows:
            key = (r["kafka_topic"], r["kafka_partition"])
            self.read[key] = max(r["offset"], self.read.get(key, r["offset"]))
        self.last = (group, run, batch)

    def release(self, unread: dict[tuple[str, int], int] | None = None) -> None:
        """Commit what the finished run has read, but nothing past the lowest ``unread``
        offset of a partition, where the run stopped early."""
        if self.last:
            group, run, batch = self.last
            unread = unread or {}
            rows = self.offsets.spark.createDataFrame(
                [(t, p, min(o, unread.get((t, p), o + 1) - 1)) for (t, p), o in self.read.items()], "kafka_topic string, kafka_partition int, kafka_offset long"
            )
            self.offsets.commit(group, rows, run, batch)
