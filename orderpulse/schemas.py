"""Schemas and defaults shared by every job.

The topic carries one JSON order event per message. Three tables are filled from it:
the raw event table (consumer-group ingest), the validated event table (Spark ingest)
and the per-minute sales table. Times are instants (``TimestampType``); money is exact
decimal.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Defaults of the order-event topic and its consumers.
DEFAULT_TOPIC = "order-events"
DEFAULT_GROUP = "order-events-postgres-consumer"
PAID_STATUS = "paid"
SHIPPED_STATUS = "shipped"
WINDOW_WIDTH = "1 minute"
WATERMARK_DELAY = "2 minutes"
WATERMARK_DELAY_SECONDS = 120
INGEST_TRIGGER = "5 seconds"
SALES_TRIGGER = "10 seconds"

# Names under which the stored tables are known to readers (and reported in counts).
RAW_TABLE_NAME = "raw_order_events"
VALIDATED_TABLE_NAME = "spark_order_events"
SALES_TABLE_NAME = "minute_sales_agg"

# Kafka source columns, also the layout of an offline topic dump.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# The ten-field order event carried in the message value.
EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(12, 2)),
    T.StructField("line_total", T.DecimalType(14, 2)),
    T.StructField("status", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
])
EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]
# Every event field but city must be present and non-null to be stored.
REQUIRED_FIELDS = [f for f in EVENT_FIELDS if f != "city"]

# What every stored event satisfies, besides having all required fields.
EVENT_CHECKS = {
    "quantity": "quantity > 0",
    "unit_price": "unit_price >= 0",
    "line_total": "line_total >= 0",
}
# Columns of the stored tables that may be null.
NULLABLE_COLUMNS = ["city", "kafka_timestamp"]

POSITION_COLUMNS = ["kafka_topic", "kafka_partition", "kafka_offset"]

# A decoded message: its source position, broker time and key, then the event fields.
DECODED_SCHEMA = T.StructType([
    T.StructField("kafka_topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("message_key", T.StringType()),
    *EVENT_SCHEMA.fields,
])
DECODED_COLUMNS = [f.name for f in DECODED_SCHEMA.fields]

RAW_TABLE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    *EVENT_SCHEMA.fields,
    T.StructField("kafka_topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])
RAW_TABLE_COLUMNS = [f.name for f in RAW_TABLE_SCHEMA.fields]

VALIDATED_TABLE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    *EVENT_SCHEMA.fields,
    T.StructField("kafka_topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("spark_batch_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])
VALIDATED_TABLE_COLUMNS = [f.name for f in VALIDATED_TABLE_SCHEMA.fields]

SALES_TABLE_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("orders_count", T.LongType()),
    T.StructField("items_count", T.LongType()),
    T.StructField("revenue", T.DecimalType(18, 2)),
    T.StructField("spark_batch_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])
SALES_TABLE_COLUMNS = [f.name for f in SALES_TABLE_SCHEMA.fields]
SALES_FIGURES = ["window_start", "window_end", "orders_count", "items_count", "revenue"]
WINDOW_KEY = ["window_start", "window_end"]

REJECTS_SCHEMA = T.StructType([
    T.StructField("kafka_topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
])
REJECTS_COLUMNS = [f.name for f in REJECTS_SCHEMA.fields]

OFFSETS_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])
OFFSETS_COLUMNS = [f.name for f in OFFSETS_SCHEMA.fields]

# Reasons a message cannot be stored, in the order they are tested.
REJECT_REASONS = [
    "unparseable",
    "not_object",
    "missing_field",
    "null_or_mistyped",
    "bad_uuid",
    "check_failed",
]

# Outcomes of consumer-group ingest, one per message read.
INGEST_OUTCOMES = ["inserted", "duplicate_skipped", "invalid"]
