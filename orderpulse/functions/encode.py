"""Encoding stored events back into topic messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.schemas import DEFAULT_TOPIC, EVENT_FIELDS

# JSON writer options: keep NULL fields (a missing city is written as null) and write
# instants with microseconds and an explicit UTC offset.
ENCODE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}


def event_value(prefix: str = "") -> Column:
    """The ten event fields as UTF-8 JSON bytes; decimals keep their exact value."""
    fields = [F.col(f"{prefix}{name}").alias(name) for name in EVENT_FIELDS]
    return F.encode(F.to_json(F.struct(*fields), ENCODE_OPTIONS), "UTF-8")


def order_key(order_id: Column) -> Column:
    """Message key: the order id as UTF-8 decimal text, so an order stays in one
    partition."""
    return F.encode(order_id.cast("string"), "UTF-8")


def encode_events(events: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Keyed messages (key, value, topic) for the given events."""
    return events.select(
        order_key(F.col("order_id")).alias("key"),
        event_value().alias("value"),
        F.lit(topic).alias("topic"),
    )
