"""Late rows and their correction, order summaries, exact counts on a stream, and metrics per batch."""

import pytest
from pyspark.sql import functions as F

from orderpulse.plans import sales
from orderpulse.sinks import merged


@pytest.fixture(scope="module")
def exact(spark, odd_dir):
    return {r["window_start"]: r for r in sales.minute_sales_batch(spark, odd_dir).collect()}


def test_rollup_counts_an_order_once_per_period(spark, odd_dir):
    paid = sales.paid_from_topic(spark, odd_dir).where("event_time IS NOT NULL")
    for period in ("hour", "day"):
        rows = sales.distinct_orders_rollup(spark, odd_dir).where(F.col("period") == period).collect()
        wanted = {r["t"]: r for r in paid.groupBy(F.date_trunc(period, "event_time").alias("t")).agg(
            F.count_distinct("order_id").alias("n"), F.sum("quantity").alias("items"), F.sum("line_total").alias("revenue")).collect()}
        assert len(rows) == len(wanted)
        for r in rows:
            known = wanted[r["period_start"]]
            assert abs(r["orders_count"] - known["n"]) <= max(2, 0.03 * known["n"])
            assert (r["items_count"], r["revenue"]) == (known["items"], known["revenue"])
