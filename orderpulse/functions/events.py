"""Column expressions for reading and checking order events.

All are built-in Spark expressions, so they stay in the JVM and inside whole-stage
code generation where Spark supports it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderpulse.schemas import EVENT_SCHEMA

# JSON reader options for the event payload. Instants without an offset are read as UTC
# whatever the session time zone; only standard JSON is accepted (no single quotes,
# no NaN or Infinity).
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "timeZone": "UTC",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # ISO-8601 date and time; seconds, fractions and the offset (+03:00, +0300, +03 or Z) are optional.
    "timestampFormat": "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS][XXX][XX][X]",
}

# 8-4-4-4-12 hexadecimal digits, either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def utf8_text(binary: Column) -> Column:
    """Bytes as UTF-8 text; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def is_valid_utf8(binary: Column) -> Column:
    return F.is_valid_utf8(binary.cast("string"))


def message_key(key: Column) -> Column:
    """The message key as text, NULL when the key is NULL or empty."""
    return F.nullif(utf8_text(key), F.lit(""))


def parse_event(payload: Column, schema: T.StructType | T.MapType = EVENT_SCHEMA) -> Column:
    """Parse a payload into the event struct, as an array of that one struct.

    A field is NULL when absent, JSON null or of the wrong JSON type; a payload that is
    not a JSON object gives a NULL struct. The payload is read as the first of two array
    elements: text after the object breaks the array, so it does not go unnoticed.
    """
    wrapped = F.from_json(_in_array(payload), T.ArrayType(schema), JSON_OPTIONS)
    return F.transform(F.array(wrapped), lambda x: F.when((F.size(x) == 2) & _closes_nothing(payload), F.get(x, F.lit(0))))


def _in_array(payload: Column) -> Column:
    return F.concat(F.lit("["), payload, F.lit(",null]"))


def _closes_nothing(payload: Column) -> Column:
    """False for text that ends the array around it early. Only text with a ``]`` can, and is read again in an object."""
    after = F.get_json_object(F.concat(F.lit('{"x":'), payload, F.lit(',"y":1}')), "$.y")
    return ~F.contains(payload, F.lit("]")) | F.coalesce(after == "1", F.lit(False))


def payload_keys(payload: Column) -> Column:
    """Keys of the outermost JSON object, NULL for anything that is not an object."""
    return F.json_object_keys(payload)


def is_json(payload: Column) -> Column:
    """True for any valid JSON document, object or not."""
    parsed = F.from_json(_in_array(payload), T.ArrayType(T.StringType()), JSON_OPTIONS)
    return F.coalesce((F.size(parsed) == 2) & _closes_nothing(payload), F.lit(False))


def is_uuid(text: Column) -> Column:
    return text.rlike(UUID_PATTERN)


def event_key(event_id: Column) -> Column:
    """Event ids compare case-insensitively and are stored in lower case."""
    return F.lower(event_id)


def arrival_order(prefix: str = "kafka_") -> Column:
    """Arrival order across partitions: broker time, then topic, partition, offset."""
    return F.struct(
        F.col(f"{prefix}timestamp"),
        F.col(f"{prefix}topic"),
        F.col(f"{prefix}partition"),
        F.col(f"{prefix}offset"),
    )

