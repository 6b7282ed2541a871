"""Per-minute sales: batch backfills, the stream, and the stored sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators import baskets, quality
from orderpulse.operators.audits import latest_windows as newest
from orderpulse.operators.decode import decode_payloads
from orderpulse.operators.sales import hourly_city_sales as city_sales
from orderpulse.operators.sales import minute_sales, orders_error, reconcile
from orderpulse.plans.data import DataFolder
from orderpulse.schemas import PAID_STATUS, SALES_TABLE_COLUMNS
from orderpulse.session import new_work_dir
from orderpulse.sinks.board import ProductBoard
from orderpulse.sinks.minutes import LateRows, MinuteOrders, MinuteSummaries, correct_late_windows
from orderpulse.sinks.tables import RejectsTable, SalesTable, validated_event_table
from orderpulse.sources.topic import stream_topic_dump
from orderpulse.streaming.jobs import start_late_rows, start_minute_sales, start_minute_summaries, start_trending_products
from orderpulse.streaming.runner import AVAILABLE_NOW, await_all, replay_in_slices, slices_as_batches

# Broker-time slice per micro-batch when a topic dump is replayed as a stream.
REPLAY_SLICE_SECONDS = 1800
LATE_SLICE_SECONDS = 600
# With this setting off, a stream judges lateness by all earlier batches, the one just before included.
ONE_BATCH_BEHIND = "spark.sql.streaming.statefulOperator.allowMultiple"


def paid_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event fields of the messages that pass the sales filter (no positions needed)."""
    events = decode_payloads(DataFolder(data_dir).envelopes(spark))
    return events.where(quality.sales_filter_condition())


def minute_sales_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute sales over the whole topic in one pass, exact distinct orders."""
    return minute_sales(paid_from_topic(spark, data_dir), "exact")


def minute_sales_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute sales with the approximate (HyperLogLog++) distinct order count."""
    return minute_sales(paid_from_topic(spark, data_dir), "approx")


def approx_orders_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact against approximate distinct orders per window, with absolute and relative
    error."""
    return orders_error(paid_from_topic(spark, data_dir))


def stored_paid_events(loaded: DataFrame) -> DataFrame:
    """Stored validated events that count as sales (same rule as the stream)."""
    return loaded.where(
        (F.col("status") == F.lit(PAID_STATUS))
        & (F.col("quantity") > 0)
        & (F.col("line_total") >= 0)
    )


def recomputed_from_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute sales recomputed from the stored validated events."""
    loaded = DataFolder(data_dir).table(spark, "loaded_order_events")
    return minute_sales(stored_paid_events(loaded), "exact")


def mart_rebuild_from_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute per-minute sales from stored events and upsert them into the sales
    table in one commit; windows without stored sales keep their rows."""
    folder = DataFolder(data_dir)
    table = SalesTable(spark, new_work_dir(spark, "sales-rebuild"), folder.sales_path)
    table.upsert(recomputed_from_stored(spark, data_dir), table.changes.last_run() + 1, 0)
    return table.read()


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored sales table against figures recomputed from stored events, window by
    window."""
    marts = DataFolder(data_dir).table(spark, "minute_sales_marts")
    return reconcile(marts, recomputed_from_stored(spark, data_dir))


def latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest rows of the stored sales table."""
    return newest(DataFolder(data_dir).table(spark, "minute_sales_marts"))


def run_minute_sales(spark: SparkSession, data_dir: str, distinct: str = "approx") -> DataFrame:
    """Run the sales stream over the available topic; return the sales table."""
    folder = DataFolder(data_dir)
    work = new_work_dir(spark, "minute-sales")
    table = SalesTable(spark, f"{work}/minute_sales_agg", folder.sales_path)
    query = start_minute_sales(
        stream_topic_dump(spark, folder.topic_path), table, f"{work}/checkpoint",
        distinct=distinct, trigger=AVAILABLE_NOW,
        orders=MinuteOrders(spark, f"{work}/minute_orders") if distinct == "exact" else None,
    )
    await_all([query])
    return table.read().select(*SALES_TABLE_COLUMNS)


def minute_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table after the stream runs over the topic, with approximate distinct
    orders."""
    return run_minute_sales(spark, data_dir, "approx")


def minute_sales_stream_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table after the stream runs over the topic, with exact distinct orders."""
    return run_minute_sales(spark, data_dir, "exact")


def minute_sales_changelog(spark: SparkSession, data_dir: str,
                           slice_seconds: int = REPLAY_SLICE_SECONDS) -> DataFrame:
    """Replay the topic as a stream, one slice of broker time per micro-batch, and
    return every window version the stream emitted, with its micro-batch.

    In update mode each batch emits the windows it touched with their running totals,
    so a window appears once per batch that changed it.
    """
    folder = DataFolder(data_dir)
    work = new_work_dir(spark, "minute-sales-changelog")
    table = SalesTable(spark, f"{work}/minute_sales_agg")
    checkpoint = f"{work}/checkpoint"

    def start(stream: DataFrame, _slice: int):
        return start_minute_sales(stream, table, checkpoint, trigger=AVAILABLE_NOW)

    replay_in_slices(spark, folder.envelopes(spark), f"{work}/topic", slice_seconds, start)
    return table.changelog().select(
        "spark_batch_id", "window_start", "window_end", "orders_count", "items_count",
        "revenue", "loaded_at",
    )


def hourly_city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid orders, items and revenue per hour and city from the stored validated events."""
    return city_sales(stored_paid_events(DataFolder(data_dir).table(spark, "loaded_order_events")))


def late_sales_correction(spark: SparkSession, data_dir: str, slice_seconds: int = LATE_SLICE_SECONDS) -> DataFrame:
    """Run the sales stream in slices of broker time, set aside the paid events that it drops as
    too late, and correct the minutes that missed them in the sales table.

    One row per corrected minute: what was late, what the stream had counted, and the figures now.
    """
    folder = DataFolder(data_dir)
    work = new_work_dir(spark, "late-sales")
    table, late = SalesTable(spark, f"{work}/minute_sales_agg", folder.sales_path), LateRows(spark, f"{work}/late")

    stream = slices_as_batches(spark, folder.envelopes(spark), f"{work}/topic", slice_seconds)
    before = spark.conf.get(ONE_BATCH_BEHIND)
    spark.conf.set(ONE_BATCH_BEHIND, "false")
    try:
        queries = [start_minute_sales(stream, table, f"{work}/checkpoints/sales", trigger=AVAILABLE_NOW),
                   start_late_rows(stream, late, f"{work}/checkpoints/late", trigger=AVAILABLE_NOW)]
        await_all(queries)
    finally:
        spark.conf.set(ONE_BATCH_BEHIND, before)
    return correct_late_windows(late, paid_from_topic(spark, data_dir), table, table.last_run() + 1)


def distinct_orders_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid orders, items and revenue per hour and day, from summaries that a stream stores with each minute.

    An order counts once per period, however many of its minutes it appears in.
    """
    work = new_work_dir(spark, "minute-summaries")
    summaries = MinuteSummaries(spark, f"{work}/minutes")
    await_all([start_minute_summaries(stream_topic_dump(spark, DataFolder(data_dir).topic_path), summaries,
                                      f"{work}/checkpoint", trigger=AVAILABLE_NOW)])
    return summaries.rollup("hour", "day")


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling products of each 15 minutes, renewed every 5, after the stream runs over the topic."""
    work = new_work_dir(spark, "trending-products")
    board = ProductBoard(spark, f"{work}/board")
    await_all([start_trending_products(
        stream_topic_dump(spark, DataFolder(data_dir).topic_path), validated_event_table(spark, f"{work}/events"),
        RejectsTable(spark, f"{work}/rejects"), board, f"{work}/checkpoint", trigger=AVAILABLE_NOW)])
    return board.read()


def payment_to_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each stored payment waited for the next shipment of its order."""
    return baskets.payment_to_shipment(DataFolder(data_dir).table(spark, "loaded_order_events"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that at least two stored orders hold."""
    return baskets.products_bought_together(DataFolder(data_dir).table(spark, "loaded_order_events"))
