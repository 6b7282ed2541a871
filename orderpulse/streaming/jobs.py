"""The three readers of the topic as Structured Streaming queries.

Each takes a streaming DataFrame of envelopes (Kafka or a file dump), its own
checkpoint and its target tables, and returns the started ``StreamingQuery``. Writes go
through ``foreachBatch`` into replay-safe tables: a batch that fails before its
checkpoint commit is replayed and overwrites its own partition with the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderpulse.operators.decode import decode_envelopes, decode_payloads
from orderpulse.operators.quality import (
    ingest_filter_condition,
    reject_rows,
    sales_filter_condition,
    validated_reject_reason,
    with_raw_reject_reason,
)
from orderpulse.operators.sales import window_sales
from orderpulse.schemas import (
    DEFAULT_GROUP,
    INGEST_TRIGGER,
    SALES_TRIGGER,
    WATERMARK_DELAY,
)
from orderpulse.sinks.archive import TopicArchive
from orderpulse.sinks.board import ProductBoard
from orderpulse.sinks.ledger import RunMarker
from orderpulse.sinks.minutes import LateRows, MinuteOrders, MinuteSummaries
from orderpulse.sinks.orders import OrderTable
from orderpulse.sinks.jdbc import JdbcEventTable, JdbcSalesTable
from orderpulse.sinks.tables import (
    EventTable,
    GroupOffsets,
    HeldProgress,
    IngestMetrics,
    OutcomeLog,
    RejectsTable,
    SalesTable,
    upsert_window_batch,
)
from orderpulse.sources.topic import from_committed, rebalanced


# State partitions of the sales aggregation. Its state holds one row per open window
# (a few with a 2-minute watermark, one per minute of the span when a backlog is read
# in one batch), so a few partitions serve any input volume; the count is fixed in the
# checkpoint when the query first starts.
SALES_STATE_PARTITIONS = 8
# Shuffled messages per task of an ingest batch. Decoded and kept in memory they take several
# times as much, so this is well below Spark's usual size.
TASK_BYTES = "8m"
# Shuffles of an ingest batch start with so many pieces. Adaptive execution joins small ones, but
# splits a large one only between the tasks that wrote it, and a large row group is written by one.
SHUFFLE_PIECES = 256
# Stands among the reject reasons for messages that validated ingest drops silently.
FILTERED = "filtered"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str | None) -> Iterator[None]:
    """Run or start something with one session setting changed (``None`` keeps it), leaving
    it as it was afterwards."""
    if value is None:
        yield
        return
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


@contextmanager
def _even_tasks(spark: SparkSession) -> Iterator[None]:
    """Within this, adaptive execution gives a task so many shuffled bytes, however large the
    batch is, also where the batch is kept in memory."""
    pieces = max(SHUFFLE_PIECES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    with (_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES),
          _setting(spark, "spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(pieces)),
          _setting(spark, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")):
        yield


def _trigger(writer, trigger: dict | None, default_interval: str):
    return writer.trigger(**(trigger or {"processingTime": default_interval}))


class InvalidMessages(ValueError):
    """Raised with ``on_invalid="fail"`` when a batch holds a message that cannot be
    stored; the batch is not committed, so the stream stops at that batch."""


def _profile(classified: DataFrame) -> list:
    """One row per topic partition of a classified batch: messages, filtered and storable
    rows, the offset range of the storable rows and the first broker time. Bounded by the
    partition count; it tells whether the batch is empty or holds rejects, and feeds the
    position probe, in one small job."""
    storable = F.col("reject_reason").isNull()
    offset = F.when(storable, F.col("kafka_offset"))
    return (
        classified.groupBy("kafka_topic", "kafka_partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(storable).alias("rows"),
            F.count_if(F.col("reject_reason") == FILTERED).alias("filtered"),
            F.min("kafka_timestamp").alias("first"),
            F.min(offset).alias("lo"),
            F.max(offset).alias("hi"),
        )
        .collect()
    )


def _set_aside(rejects: RejectsTable, classified: DataFrame, run: int, batch_id: int,
               on_invalid: str, profile: list) -> None:
    """Write the batch's rejects, or stop on the first one with ``on_invalid="fail"``."""
    if on_invalid not in ("reject", "fail"):
        raise ValueError(f"on_invalid must be 'reject' or 'fail', not {on_invalid!r}")
    if all(r["messages"] == r["rows"] + r["filtered"] for r in profile):
        return
    rows = reject_rows(classified.where(F.col("reject_reason") != FILTERED))
    if on_invalid == "fail":
        first = rows.orderBy("kafka_topic", "kafka_partition", "kafka_offset").first()
        if first is not None:
            raise InvalidMessages(
                f"{first['reject_reason']} at {first['kafka_topic']}/{first['kafka_partition']}"
                f"/{first['kafka_offset']}"
            )
        return
    rejects.write(rows, run, batch_id)


def _counted(envelopes: DataFrame) -> DataFrame:
    """Messages read per micro-batch, reported in the query's progress under
    ``observedMetrics['messages']``."""
    return envelopes.observe("messages", F.count(F.lit(1)).alias("read"))


def minute_sales_aggregates(envelopes: DataFrame, distinct: str = "approx") -> DataFrame:
    """Running per-minute totals of valid paid events, with a 2-minute watermark.

    With ``distinct="exact"`` there is one row per minute and order.

    Only rows that pass the sales filter reach the watermark, so only they advance it.
    A row whose window ended at or before the previous batch's watermark is dropped.
    """
    paid = decode_payloads(_counted(envelopes)).where(sales_filter_condition())
    paid = paid.where(F.col("event_time").isNotNull()).observe(
        "qualifying", F.count(F.lit(1)).alias("rows")
    )
    paid = paid.withWatermark("event_time", WATERMARK_DELAY)
    return MinuteOrders.aggregates(paid) if distinct == "exact" else window_sales(paid, distinct)


def start_minute_sales(envelopes: DataFrame, table: SalesTable | JdbcSalesTable, checkpoint: str,
                       distinct: str = "approx", trigger: dict | None = None,
                       on_batch=None,
                       state_partitions: int | None = SALES_STATE_PARTITIONS,
                       orders: MinuteOrders | None = None) -> StreamingQuery:
    """Keep the sales table current: update-mode window totals, upserted per batch.

    Distinct orders are counted approximately, or exactly with ``distinct="exact"`` and a table
    of ``orders`` per minute.

    ``on_batch(batch_df, batch_id, write)`` may wrap the write, for example to observe
    or interrupt it; by default the batch is written directly. ``state_partitions``
    sets the aggregation's partitions for a new checkpoint (``None`` keeps the
    session's setting).
    """
    spark = envelopes.sparkSession
    run = RunMarker(spark, checkpoint).get_or_assign([table])

    if (distinct == "exact") != (orders is not None):
        raise ValueError("exact counts, and only they, need a table of orders per minute")

    def write(batch_df: DataFrame, batch_id: int) -> None:
        if orders is None:
            upsert_window_batch(table, batch_df, run, batch_id)
        elif (figures := orders.upsert(batch_df, run, batch_id)) is not None:
            table.upsert(figures, run, batch_id)

    sink = write if on_batch is None else (lambda df, bid: on_batch(df, bid, write))
    writer = (
        minute_sales_aggregates(envelopes, distinct)
        .writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    partitions = None if state_partitions is None else str(state_partitions)
    with _setting(spark, "spark.sql.shuffle.partitions", partitions):
        return _trigger(writer, trigger, SALES_TRIGGER).start()


def ingest_validated_batch(envelopes: DataFrame, batch_id: int, run: int,
                           table: EventTable | JdbcEventTable, rejects: RejectsTable,
                           on_invalid: str = "reject", metrics: IngestMetrics | None = None) -> int:
    """Decode and filter one batch of messages, set constraint failures aside (or stop
    on them with ``on_invalid="fail"``), insert the rest if absent and note the outcomes
    in ``metrics``."""
    with _even_tasks(envelopes.sparkSession):
        return _ingest_validated(envelopes, batch_id, run, table, rejects, on_invalid, metrics)


def _ingest_validated(envelopes: DataFrame, batch_id: int, run: int, table: EventTable | JdbcEventTable,
                      rejects: RejectsTable, on_invalid: str, metrics: IngestMetrics | None) -> int:
    decoded = decode_envelopes(rebalanced(envelopes), keep_payload=True)
    passes = ingest_filter_condition()
    # Without metrics, filtered messages need not be kept for counting.
    batch = (decoded if metrics else decoded.where(passes)).persist()
    try:
        classified = batch.withColumn("reject_reason", F.when(passes, validated_reject_reason()).otherwise(F.lit(FILTERED)))
        profile = _profile(classified)
        if not profile:
            return 0
        _set_aside(rejects, classified, run, batch_id, on_invalid, profile)
        accepted = classified.where(F.col("reject_reason").isNull())
        inserted = table.insert_if_absent(
            accepted,
            run,
            batch_id,
            {"spark_batch_id": F.lit(batch_id).cast("long"), "loaded_at": F.current_timestamp()},
            ranges=profile,
        )
        if metrics:
            read, storable, filtered = (sum(r[c] for r in profile) for c in ("messages", "rows", "filtered"))
            first = min((r["first"] for r in profile if r["first"]), default=None)
            metrics.write((first, read, filtered, read - storable - filtered, storable - inserted, inserted), run, batch_id)
        return inserted
    finally:
        batch.unpersist()


def start_validated_ingest(envelopes: DataFrame, table: EventTable | JdbcEventTable, rejects: RejectsTable,
                           checkpoint: str, trigger: dict | None = None,
                           on_batch=None, on_invalid: str = "reject",
                           metrics: IngestMetrics | None = None) -> StreamingQuery:
    """Store each parsed, filtered event once, with position and batch id."""
    spark = envelopes.sparkSession
    run = RunMarker(spark, checkpoint).get_or_assign([table, rejects.log])

    def write(batch_df: DataFrame, batch_id: int) -> None:
        ingest_validated_batch(batch_df, batch_id, run, table, rejects, on_invalid, metrics)

    sink = write if on_batch is None else (lambda df, bid: on_batch(df, bid, write))
    writer = (
        _counted(envelopes).writeStream.outputMode("append")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger, INGEST_TRIGGER).start()


def ingest_raw_batch(envelopes: DataFrame, batch_id: int, run: int, table: EventTable,
                     rejects: RejectsTable, offsets: GroupOffsets | HeldProgress, group: str,
                     outcomes: OutcomeLog | None = None, on_invalid: str = "reject") -> int:
    """Decode one batch of messages, store the valid ones once, set the rest aside,
    then commit the group's offsets.

    The commit comes after the table write, so a failed write leaves the offsets where
    they were and the messages are read again.
    """
    with _even_tasks(envelopes.sparkSession):
        return _ingest_raw(envelopes, batch_id, run, table, rejects, offsets, group, outcomes, on_invalid)


def _ingest_raw(envelopes: DataFrame, batch_id: int, run: int, table: EventTable, rejects: RejectsTable,
                offsets: GroupOffsets | HeldProgress, group: str, outcomes: OutcomeLog | None, on_invalid: str) -> int:
    batch = decode_envelopes(rebalanced(envelopes), keep_payload=True).persist()
    try:
        classified = with_raw_reject_reason(batch)
        profile = _profile(classified)
        if not profile:
            return 0
        _set_aside(rejects, classified, run, batch_id, on_invalid, profile)
        valid = classified.where(F.col("reject_reason").isNull())
        inserted = table.insert_if_absent(
            valid, run, batch_id, {"received_at": F.current_timestamp()}, ranges=profile
        )
        if outcomes is not None:
            read = sum(r["messages"] for r in profile)
            storable = sum(r["rows"] for r in profile)
            outcomes.write(
                {
                    "inserted": inserted,
                    "duplicate_skipped": storable - inserted,
                    "invalid": read - storable,
                },
                run,
                batch_id,
            )
        offsets.commit(group, batch, run, batch_id)
        return inserted
    finally:
        batch.unpersist()


def start_raw_ingest(envelopes: DataFrame, table: EventTable | JdbcEventTable, rejects: RejectsTable,
                     offsets: GroupOffsets, checkpoint: str, group: str = DEFAULT_GROUP,
                     trigger: dict | None = None, ignore_committed: bool = False,
                     on_batch=None, outcomes: OutcomeLog | None = None,
                     on_invalid: str = "reject",
                     progress: HeldProgress | None = None) -> StreamingQuery:
    """Consumer-group ingest: resume from the group's committed offsets (earliest where
    none, or everywhere with ``ignore_committed``), store valid events once, set
    invalid messages aside and commit progress after each write, or to ``progress``,
    which the caller releases when a bounded run has read everything."""
    spark = envelopes.sparkSession
    run = RunMarker(spark, checkpoint).get_or_assign([table, rejects.log, offsets.log])
    committed = {} if ignore_committed else offsets.starting(group, checkpoint)
    read = from_committed(envelopes, committed)

    def write(batch_df: DataFrame, batch_id: int) -> None:
        ingest_raw_batch(batch_df, batch_id, run, table, rejects, progress or offsets, group, outcomes,
                         on_invalid)

    sink = write if on_batch is None else (lambda df, bid: on_batch(df, bid, write))
    writer = (
        _counted(read).writeStream.outputMode("append")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger, INGEST_TRIGGER).start()


def _start_writer(envelopes: DataFrame, write, checkpoint: str, trigger: dict | None, on_batch) -> StreamingQuery:
    sink = write if on_batch is None else (lambda df, bid: on_batch(df, bid, write))
    writer = (
        _counted(envelopes).writeStream.outputMode("append")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger, INGEST_TRIGGER).start()


def start_topic_archive(envelopes: DataFrame, archive: TopicArchive, checkpoint: str,
                        trigger: dict | None = None, on_batch=None) -> StreamingQuery:
    """Copy every message into the archive, once per position and unchanged."""
    run = RunMarker(envelopes.sparkSession, checkpoint).get_or_assign([archive.log])

    def write(batch_df: DataFrame, batch_id: int) -> None:
        archive.add(batch_df, run, batch_id)

    return _start_writer(envelopes, write, checkpoint, trigger, on_batch)


def start_order_status(envelopes: DataFrame, events: EventTable, rejects: RejectsTable, orders: OrderTable,
                       checkpoint: str, trigger: dict | None = None, on_batch=None) -> StreamingQuery:
    """Keep one row per order current.

    Each batch goes through validated ingest into ``events`` first, which lets every event
    through once; then orders are brought up to date with all events stored since the last
    batch that reached them, also if a run stopped in between.
    """
    run = RunMarker(envelopes.sparkSession, checkpoint).get_or_assign([events, rejects.log, orders.changes])

    def write(batch_df: DataFrame, batch_id: int) -> None:
        ingest_validated_batch(batch_df, batch_id, run, events, rejects)
        orders.catch_up(events, run, batch_id)

    return _start_writer(envelopes, write, checkpoint, trigger, on_batch)


def start_trending_products(envelopes: DataFrame, events: EventTable, rejects: RejectsTable, board: ProductBoard,
                            checkpoint: str, trigger: dict | None = None, on_batch=None) -> StreamingQuery:
    """Keep the board of best-selling products current, counting each event once like :func:`start_order_status`."""
    run = RunMarker(envelopes.sparkSession, checkpoint).get_or_assign([events, rejects.log, board])

    def write(batch_df: DataFrame, batch_id: int) -> None:
        ingest_validated_batch(batch_df, batch_id, run, events, rejects)
        board.catch_up(events, run, batch_id)

    return _start_writer(envelopes, write, checkpoint, trigger, on_batch)


def _start_paid_writer(envelopes: DataFrame, target: MinuteSummaries | LateRows, add, checkpoint: str, trigger: dict | None,
                       on_batch) -> StreamingQuery:
    run = RunMarker(envelopes.sparkSession, checkpoint).get_or_assign([target])

    def write(batch_df: DataFrame, batch_id: int) -> None:
        with _even_tasks(batch_df.sparkSession):
            paid = decode_envelopes(rebalanced(batch_df)).where(sales_filter_condition()).persist()
            try:
                add(paid, run, batch_id)
            finally:
                paid.unpersist()

    return _start_writer(envelopes, write, checkpoint, trigger, on_batch)


def start_minute_summaries(envelopes: DataFrame, summaries: MinuteSummaries, checkpoint: str,
                           trigger: dict | None = None, on_batch=None) -> StreamingQuery:
    """Store each batch's share of every minute's sales, with a summary of its orders; nothing is late."""
    return _start_paid_writer(envelopes, summaries, summaries.add, checkpoint, trigger, on_batch)


def start_late_rows(envelopes: DataFrame, late: LateRows, checkpoint: str,
                    trigger: dict | None = None, on_batch=None) -> StreamingQuery:
    """Set aside the paid events that the minute sales stream drops as too late.

    Run it beside that stream, with the same input per batch: what is late depends on earlier batches.
    """
    return _start_paid_writer(envelopes, late, late.set_aside, checkpoint, trigger, on_batch)
