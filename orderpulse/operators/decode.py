"""Decode topic messages into typed order-event rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.events import message_key, parse_event, utf8_text
from orderpulse.schemas import DECODED_COLUMNS, EVENT_FIELDS


def _parsed_once(df: DataFrame, payload_col: str, keep: list[str]) -> DataFrame:
    """Parse ``payload_col`` once and flatten the event next to the ``keep`` columns.

    The parse sits behind a generator so the optimizer cannot copy it into each filter
    that is later pushed down: every payload is parsed exactly once per scan.
    """
    return df.select(
        *keep,
        F.inline(parse_event(F.col(payload_col))),
    )


def decode_envelopes(envelopes: DataFrame, keep_payload: bool = False,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per message, repeats kept: source position, broker time, key and the
    ten event fields.

    The value is read as UTF-8 (invalid bytes become U+FFFD). A payload that is not a
    JSON object gives ten NULL fields; a mistyped or absent field is NULL. With
    ``keep_payload`` the decoded text and the raw bytes are kept (``payload``,
    ``value``), for rejects; ``carry`` names further input columns to pass through.
    """
    extra = (["payload", "value"] if keep_payload else []) + list(carry)
    staged = envelopes.select(
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        message_key(F.col("key")).alias("message_key"),
        utf8_text(F.col("value")).alias("payload"),
        *[F.col(c) for c in extra if c != "payload"],
    )
    decoded = _parsed_once(staged, "payload", DECODED_COLUMNS[:5] + extra)
    return decoded.select(*DECODED_COLUMNS, *extra)


def decode_payloads(envelopes: DataFrame) -> DataFrame:
    """Only the ten event fields of each message, for jobs that need no position."""
    staged = envelopes.select(utf8_text(F.col("value")).alias("payload"))
    return _parsed_once(staged, "payload", []).select(*EVENT_FIELDS)
