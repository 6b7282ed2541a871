"""Profile of the fields that producers really send, whatever the event schema reads of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderpulse.functions.events import is_valid_utf8, parse_event, utf8_text
from orderpulse.schemas import EVENT_FIELDS

#: A JSON string with its quotes. It never backtracks, so long strings need no deep stack.
STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'


def marked_fields(payload: Column) -> Column:
    """Fields of a JSON object as a map from name to text, in an array of one; NULL for anything else.

    Every string is given a leading ``s`` before parsing, which tells the text ``"2"`` from the
    number 2 once values are read as text. A repeated field stays repeated.
    """
    marked = F.regexp_replace(payload, F.lit(STRING), F.lit('"s$1"'))
    return parse_event(marked, T.MapType(T.StringType(), T.StringType()))


def field_types(fields: Column) -> Column:
    """Distinct (field, json_type) of such a map, sorted."""
    def kind(value: Column) -> Column:
        first = F.substring(value, 1, 1)
        return (F.when(value.isNull(), "null").when(first == "s", "string").when(first == "{", "object")
                .when(first == "[", "array").when(first.isin("t", "f"), "boolean")
                .when(value.rlike(r"^-?[0-9]+\z"), "integer").otherwise("decimal"))

    named = F.transform(F.map_entries(fields), lambda f: F.struct(F.substr(f["key"], F.lit(2)).alias("field"), kind(f["value"]).alias("json_type")))
    return F.array_sort(F.array_distinct(named))


def payload_field_profile(envelopes: DataFrame) -> DataFrame:
    """Messages per top-level field and JSON type, with the first and last broker time.

    Only messages that are JSON objects count, once per position. Few layouts (sets of fields and
    types) make up a topic, so messages are counted per layout before fields are told apart.
    """
    position = ["topic", "partition", "offset", "timestamp"]
    readable = envelopes.where((F.length("value") > 0) & is_valid_utf8(F.col("value")))
    parsed = readable.select(*position, F.explode(marked_fields(utf8_text(F.col("value")))).alias("fields"))
    messages = parsed.where("fields IS NOT NULL").select(*position, field_types(F.col("fields")).alias("layout")).distinct()
    layouts = messages.groupBy("layout").agg(F.count("*").alias("messages"), F.min("timestamp").alias("first_seen"),
                                             F.max("timestamp").alias("last_seen"))
    return (layouts.select(F.inline("layout"), "messages", "first_seen", "last_seen")
            .groupBy("field", "json_type", F.col("field").isin(EVENT_FIELDS).alias("known"))
            .agg(F.sum("messages").alias("messages"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")))
