"""Jobs over the topic alone: decoding, filters, quarantine, duplicates and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.encode import encode_events
from orderpulse.operators import dedup, lateness, quality
from orderpulse.operators.audits import consumer_lag as lag_of
from orderpulse.operators.audits import line_total_mismatches
from orderpulse.operators.audits import partition_load as load_of
from orderpulse.operators.decode import decode_envelopes
from orderpulse.operators.profile import payload_field_profile as field_profile
from orderpulse.plans.data import DataFolder
from orderpulse.schemas import DECODED_COLUMNS, EVENT_FIELDS, POSITION_COLUMNS, REJECTS_COLUMNS
from orderpulse.session import new_work_dir
from orderpulse.sources.topic import offset_range, spread

# Width of the broker-time slices that model the sales stream's micro-batches: the
# live stream's trigger interval.
SALES_TRIGGER_SECONDS = 10
LATENESS_COLUMNS = [*POSITION_COLUMNS, "kafka_timestamp", "event_id", "order_id", "quantity", "line_total", "status", "event_time"]


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message as a typed event row with its position; repeats kept."""
    return decode_envelopes(DataFolder(data_dir).envelopes(spark))


def decoded_per_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decoded row per position. Copies decode alike, so payloads need not be shuffled to find them."""
    return decoded(spark, data_dir).distinct()


def classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its payload text and raw-ingest reject reason; repeats kept."""
    envelopes = DataFolder(data_dir).envelopes(spark)
    return quality.with_raw_reject_reason(decode_envelopes(envelopes, keep_payload=True))


def decode_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message as a typed event row with position, broker time and key; repeats kept."""
    return decoded(spark, data_dir).select(*DECODED_COLUMNS)


def encode_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored validated events as keyed JSON messages, ready to publish."""
    return encode_events(DataFolder(data_dir).table(spark, "loaded_order_events"))


def offset_slice(spark: SparkSession, data_dir: str, start: dict[int, int] | None = None,
                 end: dict[int, int] | None = None) -> DataFrame:
    """Messages in ``[start, end)`` per partition; the whole topic by default."""
    return offset_range(DataFolder(data_dir).envelopes(spark), start, end)


def valid_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages the validated reader keeps: an event id, positive quantity,
    non-negative price and total."""
    return quality.valid_ingest_events(decoded(spark, data_dir))


def paid_sales_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages the sales reader counts: exact status paid, an event id, positive
    quantity, non-negative total."""
    return quality.paid_sales_events(decoded(spark, data_dir))


def dedup_by_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first arrival of each event id (case-insensitive), with no time limit."""
    return dedup.first_per_event_id(decoded(spark, data_dir)).select(*DECODED_COLUMNS)


def dedup_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decoded row per source position, absorbing redelivered copies."""
    return decoded_per_position(spark, data_dir)


def reject_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: each position raw ingest cannot store, with its payload text and first
    failing reason."""
    return quality.reject_rows(classified(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing positions per reject reason."""
    return quality.reason_counts(reject_events(spark, data_dir))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions violating each rule of the event tables, one row per rule."""
    return quality.constraint_audit(decoded(spark, data_dir))


def repeated_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids delivered at two or more positions, such as producer retries."""
    return dedup.repeated_event_ids(decoded(spark, data_dir))


def repeated_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions read more than once, such as after a consumer restart."""
    return dedup.repeated_positions(DataFolder(data_dir).envelopes(spark))


def line_total_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated events whose total differs from quantity times price, which no reader
    checks."""
    return line_total_mismatches(quality.valid_ingest_events(decoded(spark, data_dir))).distinct()


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that reached the topic more than the watermark delay after their event time."""
    return lateness.late_arrivals(decoded(spark, data_dir)).distinct()


def watermark_dropped_events(spark: SparkSession, data_dir: str,
                             trigger_seconds: int = SALES_TRIGGER_SECONDS) -> DataFrame:
    """Paid events the live sales stream drops as too late, with micro-batches modelled
    as ``trigger_seconds`` slices of broker time.

    The topic is decoded once into a narrow table, which is read for the watermarks and for the late rows.
    """
    path = f"{new_work_dir(spark, 'lateness')}/decoded"
    events = decode_envelopes(spread(DataFolder(data_dir).envelopes(spark))).select(*LATENESS_COLUMNS)
    events.write.parquet(path)
    return lateness.watermark_drops(
        spark.read.schema(events.schema).parquet(path), quality.sales_filter_condition(), trigger_seconds
    )


def validated_reject_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows passing the validated filter that would break the validated table constraints."""
    envelopes = DataFolder(data_dir).envelopes(spark)
    passed = quality.valid_ingest_events(decode_envelopes(envelopes, keep_payload=True))
    judged = passed.withColumn("reject_reason", quality.validated_reject_reason())
    return quality.reject_rows(judged).select(*REJECTS_COLUMNS)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each committed group offset trails the end of its partition."""
    folder = DataFolder(data_dir)
    return lag_of(folder.table(spark, "consumer_offsets"), folder.envelopes(spark))


def insertable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows first-wins insertion would add to the raw event table from the whole topic."""
    folder = DataFolder(data_dir)
    valid = quality.with_raw_reject_reason(
        decode_envelopes(folder.envelopes(spark), keep_payload=True)
    ).where(F.col("reject_reason").isNull()).select(*DECODED_COLUMNS)
    added = dedup.insertable_rows(valid, folder.table(spark, "received_order_events"))
    return added.select(*EVENT_FIELDS, *POSITION_COLUMNS)


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, positions and key skew per topic partition."""
    return load_of(DataFolder(data_dir).envelopes(spark))


def position_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events that validated ingest can never store, because stored rows of other
    events, as from an earlier life of the topic, hold their positions."""
    valid = quality.valid_ingest_events(decoded(spark, data_dir))
    storable = valid.where(quality.validated_reject_reason().isNull())
    return dedup.position_conflicts(storable, DataFolder(data_dir).table(spark, "loaded_order_events"))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and JSON types that producers really send, with their first and last broker time."""
    return field_profile(spread(DataFolder(data_dir).envelopes(spark)))
