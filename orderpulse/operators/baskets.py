"""What happens within orders: waits between payment and shipment, and products bought together.

One order may hold a large share of all events, so neither job brings an order's events
together in one task or pairs them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.schemas import PAID_STATUS, SHIPPED_STATUS

#: Events of an order are searched within slices of this length, then slice by slice.
SLICE_SECONDS = 60


def payment_to_shipment(events: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Each payment with the first shipment of its order at or after it, and the wait in seconds.

    Of shipments at the same time the lowest id counts. A payment without a later shipment,
    an order or a time keeps NULLs. The shipment is looked up within the payment's slice of time
    and, if there is none, taken from the order's next slice that has one.
    """
    shipment = F.when((F.col("status") == SHIPPED_STATUS) & F.col("order_id").isNotNull() & F.col("event_time").isNotNull(),
                      F.struct("event_time", "id"))
    steps = events.where(F.col("status").isin(PAID_STATUS, SHIPPED_STATUS)).select(
        "id", "event_id", "order_id", "line_total", "status", "event_time", shipment.alias("shipment"),
        F.floor(F.unix_micros("event_time") / F.lit(slice_seconds * 1_000_000)).alias("slice"))
    in_slice = (Window.partitionBy("order_id", "slice").orderBy(F.desc("event_time"))
                .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    payments = steps.withColumn("soon", F.min("shipment").over(in_slice)).where(F.col("status") == PAID_STATUS)

    after_slice = Window.partitionBy("order_id").orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    later = (steps.groupBy("order_id", "slice").agg(F.min("shipment").alias("first"))
             .select("order_id", "slice", F.min("first").over(after_slice).alias("later")).where("later IS NOT NULL"))
    found = payments.join(later, ["order_id", "slice"], "left").withColumn("next", F.coalesce("soon", "later"))
    waited = F.unix_micros("next.event_time") - F.unix_micros("event_time")
    return found.select("id", "event_id", "order_id", "line_total", F.col("event_time").alias("paid_time"),
                        F.col("next.id").alias("shipped_id"), F.col("next.event_time").alias("shipped_time"),
                        (waited / F.lit(1_000_000)).alias("wait_seconds"))


def products_bought_together(events: DataFrame) -> DataFrame:
    """Pairs of products that at least two orders hold, with the orders of both and of each.

    The order with the most products is never paired up: a pair that two orders hold is also in
    another order, so it is enough to look up whether the largest one holds both products.
    Products of a single order are left out beforehand.
    """
    held = events.select("order_id", "product_id").dropna().distinct()
    most = held.groupBy("order_id").count().orderBy(F.desc("count"), "order_id").first()
    largest = F.col("order_id").eqNullSafe(F.lit(most and most["order_id"]).cast("bigint"))
    products = (held.groupBy("product_id").agg(F.count("*").alias("orders"), F.bool_or(largest).alias("in_largest"))
                .where("orders > 1"))
    rest = held.where(~largest).join(products, "product_id").select("order_id", F.struct("product_id", "orders", "in_largest").alias("p"))
    pairs = (rest.withColumnRenamed("p", "a").join(rest.withColumnRenamed("p", "b"), "order_id")
             .where("a.product_id < b.product_id")
             .groupBy(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b"),
                      F.col("a.orders").alias("orders_a"), F.col("b.orders").alias("orders_b"),
                      F.expr("a.in_largest AND b.in_largest").alias("in_largest"))
             .agg(F.count("*").alias("others")))
    together = F.col("others") + F.col("in_largest").cast("bigint")
    return (pairs.withColumn("orders_together", together).where("orders_together > 1")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b"))
