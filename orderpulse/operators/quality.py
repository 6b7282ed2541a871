"""Validity rules of the three readers, rejects and constraint audits.

The readers disagree on purpose, and each rule is kept as its reader applies it:

* validated ingest keeps events with an event id, a positive quantity and a
  non-negative price and total, and drops the rest silently;
* minute sales keeps paid events with an event id, a positive quantity and a
  non-negative total (the price is not checked);
* raw ingest stores only events that satisfy every constraint of the event tables and
  sets the rest aside with a reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.events import is_json, is_uuid, is_valid_utf8, payload_keys
from orderpulse.schemas import EVENT_CHECKS, PAID_STATUS, POSITION_COLUMNS, REJECTS_COLUMNS, REQUIRED_FIELDS


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def ingest_filter_condition() -> Column:
    """The validated-ingest filter; a NULL in a tested field fails."""
    return F.coalesce(
        F.col("event_id").isNotNull()
        & (F.col("quantity") > 0)
        & (F.col("unit_price") >= 0)
        & (F.col("line_total") >= 0),
        F.lit(False),
    )


def sales_filter_condition() -> Column:
    """The minute-sales filter: exact, case-sensitive 'paid'; the price is not checked."""
    return F.coalesce(
        F.col("event_id").isNotNull()
        & (F.col("quantity") > 0)
        & (F.col("line_total") >= 0)
        & (F.col("status") == F.lit(PAID_STATUS)),
        F.lit(False),
    )


def valid_ingest_events(decoded: DataFrame) -> DataFrame:
    return decoded.where(ingest_filter_condition())


def paid_sales_events(decoded: DataFrame) -> DataFrame:
    return decoded.where(sales_filter_condition())


def check_failed_condition() -> Column:
    return _any([~F.expr(rule) for rule in EVENT_CHECKS.values()])


def raw_reject_reason() -> Column:
    """First reason raw ingest cannot store a message, NULL when it can.

    Needs the decoded fields plus ``payload`` (UTF-8 text) and ``value`` (bytes). The
    key list of the payload is only computed for the rare rows that miss a field, so a
    valid message is parsed once.
    """
    any_null = _any([F.col(c).isNull() for c in REQUIRED_FIELDS])
    keys = payload_keys(F.col("payload"))
    missing = _any([~F.array_contains(keys, F.lit(c)) for c in REQUIRED_FIELDS])
    payload_failure = (
        F.when(
            F.col("value").isNull()
            | (F.length(F.col("value")) == 0)
            | ~is_valid_utf8(F.col("value")),
            F.lit("unparseable"),
        )
        .when(~is_json(F.col("payload")), F.lit("unparseable"))
        .when(keys.isNull(), F.lit("not_object"))
        .when(missing, F.lit("missing_field"))
        .otherwise(F.lit("null_or_mistyped"))
    )
    return (
        F.when(any_null | F.col("value").isNull(), payload_failure)
        .when(~is_valid_utf8(F.col("value")), F.lit("unparseable"))
        .when(~is_uuid(F.col("event_id")), F.lit("bad_uuid"))
        .when(check_failed_condition(), F.lit("check_failed"))
    )


def validated_reject_reason() -> Column:
    """First constraint of the validated table broken by a row that passed its filter."""
    nullable_checked = ["order_id", "customer_id", "product_id", "status", "event_time"]
    return (
        F.when(_any([F.col(c).isNull() for c in nullable_checked]), F.lit("null_or_mistyped"))
        .when(~is_uuid(F.col("event_id")), F.lit("bad_uuid"))
    )


def with_raw_reject_reason(decoded_with_payload: DataFrame) -> DataFrame:
    return decoded_with_payload.withColumn("reject_reason", raw_reject_reason())


def reject_rows(classified: DataFrame) -> DataFrame:
    """Rejected messages in the rejects-table layout, one per position.

    Copies of a position are identical, so a plain distinct (a hash aggregate with
    map-side combining) collapses repeated reads.
    """
    return (
        classified.where(F.col("reject_reason").isNotNull())
        .select(*REJECTS_COLUMNS)
        .distinct()
    )


def reason_counts(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("positions"))


def constraint_audit(decoded: DataFrame) -> DataFrame:
    """Violations per constraint rule over distinct positions.

    Only the position, the event id and a flag per rule are grouped, never the payload:
    first per position, which counts its reads, then per event id (the grouping that the
    repeat rule needs, combined map-side, so a hot or null id costs nothing extra) and
    then over all ids.
    """
    rules: list[tuple[str, Column]] = [(f"{c}_null", F.col(c).isNull()) for c in REQUIRED_FIELDS]
    rules += [
        ("event_id_not_uuid", F.col("event_id").isNotNull() & ~is_uuid(F.col("event_id"))),
        ("quantity_not_positive", F.col("quantity") <= 0),
        ("unit_price_negative", F.col("unit_price") < 0),
        ("line_total_negative", F.col("line_total") < 0),
    ]
    flagged = decoded.select(*POSITION_COLUMNS, F.lower(F.col("event_id")).alias("_eid"),
                             *[F.coalesce(cond, F.lit(False)).alias(name) for name, cond in rules])
    per_position = flagged.groupBy(*flagged.columns).agg((F.count(F.lit(1)) > 1).alias("position_repeated"))
    names = [name for name, _ in rules] + ["position_repeated"]
    per_event = per_position.groupBy("_eid").agg(
        F.count(F.lit(1)).alias("_positions"), *[F.count_if(F.col(name)).alias(name) for name in names]
    )
    repeated = F.when(F.col("_eid").isNotNull() & (F.col("_positions") > 1), F.col("_positions"))
    totals = per_event.agg(
        *[F.sum(name).alias(name) for name in names],
        F.sum(repeated).alias("event_id_repeated"),
    )
    names = names[:-1] + ["event_id_repeated", "position_repeated"]
    stack = ", ".join(f"'{name}', coalesce(cast(`{name}` as bigint), 0L)" for name in names)
    return totals.selectExpr(f"stack({len(names)}, {stack}) as (rule, violations)")
