"""Repairs event fields whose text the event tables' column types would accept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderpulse.functions.events import parse_event
from orderpulse.schemas import EVENT_SCHEMA

INTEGER_FIELDS = [f for f in EVENT_SCHEMA if isinstance(f.dataType, T.IntegralType)]
# A whole number as text, with any surrounding white space.
WHOLE_NUMBER = r"^\p{IsWhite_Space}*([+-]?[0-9]+)\p{IsWhite_Space}*\z"
# An event id without its hyphens, in the five groups that they separate.
BARE_UUID = r"^([0-9a-fA-F]{8})([0-9a-fA-F]{4})([0-9a-fA-F]{4})([0-9a-fA-F]{4})([0-9a-fA-F]{12})\z"


def _whole_number(text: Column, is_number: Column, kind: T.DataType) -> Column:
    """``text`` as an integer: a JSON number may have a zero fraction, quoted text only digits."""
    value = text.try_cast("decimal(38,18)")
    digits = F.nullif(F.regexp_extract(text, WHOLE_NUMBER, 1), F.lit(""))
    return F.when(is_number, F.when(value % 1 == 0, value.try_cast(kind))).otherwise(digits.try_cast(kind))


def repair_events(decoded: DataFrame) -> DataFrame:
    """Decoded messages with ``payload``, whose integer fields may also be written ``2.0`` or
    ``"2"`` and whose event ids may lack their hyphens. Fields that cannot be read stay null."""
    names = [f.name for f in INTEGER_FIELDS]
    as_text = T.StructType([T.StructField(n, T.StringType()) for n in names])
    as_number = T.StructType([T.StructField(n, T.DoubleType()) for n in names])
    read = decoded.withColumns({
        "_text": F.get(parse_event(F.col("payload"), as_text), F.lit(0)),
        "_number": F.get(parse_event(F.col("payload"), as_number), F.lit(0)),
    })
    repaired = {
        f.name: F.coalesce(F.col(f.name), _whole_number(F.col(f"_text.{f.name}"), F.col(f"_number.{f.name}").isNotNull(),
                                                        f.dataType))
        for f in INTEGER_FIELDS
    }
    repaired["event_id"] = F.lower(F.regexp_replace("event_id", BARE_UUID, "$1-$2-$3-$4-$5"))
    return read.withColumns(repaired).drop("_text", "_number")
