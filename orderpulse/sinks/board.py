"""The board of best-selling products: per window the products with the most items, kept up by a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderpulse.operators.sales import flatten_window
from orderpulse.schemas import PAID_STATUS, WINDOW_KEY
from orderpulse.sinks.ledger import BATCH, RUN, latest_per_key, written_after
from orderpulse.sinks.merged import MergedLog
from orderpulse.sinks.tables import EventTable

WIDTH_MINUTES = 15
RENEWED_MINUTES = 5
PLACES = 10

_FIGURES = [T.StructField("product_id", T.LongType()), T.StructField("items_count", T.LongType()),
            T.StructField("revenue", T.DecimalType(18, 2))]


def _sums(items: str = "items_count", revenue: str = "revenue") -> list:
    return [F.sum(items).cast("long").alias("items_count"), F.sum(revenue).cast("decimal(18,2)").alias("revenue")]


class ProductBoard:
    """The ten best-selling products of the last 15 minutes, for every fifth minute.

    Sales are stored as sums per product and slice of five minutes, which any later sale can add
    to. Each batch ranks the windows anew that its sales fall into, however old they are.
    """

    SALES_SCHEMA = T.StructType([T.StructField("slice_start", T.TimestampType()), *_FIGURES])
    BOARD_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
                                 T.StructField("rank", T.IntegerType()), *_FIGURES])

    def __init__(self, spark: SparkSession, root: str):
        self.sales = MergedLog(spark, f"{root}/sales", self.SALES_SCHEMA, shrink=self._joined, order=["slice_start"]).ensure()
        self.board = MergedLog(spark, f"{root}/board", self.BOARD_SCHEMA).ensure()

    @staticmethod
    def _joined(rows: DataFrame) -> DataFrame:
        latest = F.max(F.struct(RUN, BATCH))
        return rows.groupBy("slice_start", "product_id").agg(*_sums(), latest[RUN].alias(RUN), latest[BATCH].alias(BATCH))

    def last_run(self) -> int:
        return max(self.sales.last_run(), self.board.last_run())

    def catch_up(self, events: EventTable, run: int, batch: int) -> None:
        """Add the sales of all events stored since the last batch that reached this table.

        A replayed batch replaces its own sales and ranks. If a run stopped after storing sales,
        the next batch ranks their windows.
        """
        paid = written_after(events.rows.read(), self.sales, run, batch).where(F.col("status") == PAID_STATUS)
        slices = paid.groupBy(F.window("event_time", f"{RENEWED_MINUTES} minutes").alias("slice"), "product_id")
        self.sales.write(slices.agg(*_sums("quantity", "line_total")).withColumn("slice_start", F.col("slice.start")), run, batch)
        self._rank(written_after(self.sales.read(), self.board, run, batch).select("slice_start").distinct(), run, batch)

    def _rank(self, changed: DataFrame, run: int, batch: int) -> None:
        first, last = changed.agg(F.min("slice_start"), F.max("slice_start")).first()
        if first is None:
            return
        window = F.window("slice_start", f"{WIDTH_MINUTES} minutes", f"{RENEWED_MINUTES} minutes")
        reach = F.expr(f"INTERVAL {WIDTH_MINUTES} MINUTES")
        # The bounds reach the scan of the merged files, which are sorted by time.
        near = self.sales.read().where(F.col("slice_start").between(F.lit(first) - reach, F.lit(last) + reach))
        touched = changed.select(window.alias("window")).distinct()
        totals = (near.select(window.alias("window"), *self.SALES_SCHEMA.names[1:]).join(touched, "window", "left_semi")
                  .groupBy("window", "product_id").agg(*_sums()))
        order = Window.partitionBy("window").orderBy(F.desc("items_count"), F.desc("revenue"), "product_id")
        ranked = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PLACES)
        self.board.write(flatten_window(ranked), run, batch)

    def read(self) -> DataFrame:
        """One row per window and rank. Sales are only ever added, so a window never loses a rank."""
        return latest_per_key(self.board.read(), ["window_start", "rank"]).select(*self.BOARD_SCHEMA.names)
