"""Deduplication and first-wins insertion on the event tables' two unique keys.

The event tables are unique by event id (compared case-insensitively) and by source
position (topic, partition, offset). Inserting messages one at a time in arrival order
and skipping any that collide on either key is equivalent to the set-based plan below,
provided that rows sharing a position are copies (a log guarantees that):

1. drop candidates whose position is already stored (anti-join);
2. keep the first arrival per event id (aggregate with map-side combining);
3. drop event ids that are already stored (anti-join); steps 2 and 3 commute.

In any other order, a row that sequential insertion would skip for its position could
suppress a later, good copy of the same event.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.events import arrival_order, event_key
from orderpulse.schemas import POSITION_COLUMNS

EVENT_KEY = "_eid"


def first_per_event_id(decoded: DataFrame) -> DataFrame:
    """One row per event id (case-insensitive): the first to arrive, with no time limit.

    The kept row's event id is written in lower case. Null event ids are ignored.
    """
    columns = decoded.columns
    keyed = decoded.where(F.col("event_id").isNotNull()).withColumn(
        EVENT_KEY, event_key(F.col("event_id"))
    )
    first = keyed.groupBy(EVENT_KEY).agg(
        F.min_by(F.struct(*columns), arrival_order()).alias("_row")
    )
    return first.select("_row.*").withColumn("event_id", event_key(F.col("event_id")))


def repeated_event_ids(decoded: DataFrame) -> DataFrame:
    """Event ids seen at two or more positions, with positions and deliveries."""
    per_position = (
        decoded.where(F.col("event_id").isNotNull())
        .groupBy(event_key(F.col("event_id")).alias("event_id"), *POSITION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_reads"))
    )
    return (
        per_position.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.sum("_reads").cast("long").alias("deliveries"),
        )
        .where(F.col("positions") >= 2)
    )


def repeated_positions(envelopes: DataFrame) -> DataFrame:
    """Positions read more than once, with the number of reads."""
    return (
        envelopes.groupBy("topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("reads"))
        .where(F.col("reads") >= 2)
    )


def distinct_positions(envelopes: DataFrame) -> DataFrame:
    """One envelope per position. Copies are identical, so a distinct over the whole
    row is a hash aggregate (no sort) and absorbs redelivery."""
    return envelopes.distinct()


def key_ranges(candidates: DataFrame) -> list:
    """Per topic partition of the candidates: lowest and highest offset and row count.
    One row per topic partition, so the list is bounded by the partition count."""
    return (
        candidates.groupBy("kafka_topic", "kafka_partition")
        .agg(
            F.min("kafka_offset").alias("lo"),
            F.max("kafka_offset").alias("hi"),
            F.count(F.lit(1)).alias("rows"),
        )
        .collect()
    )


def offset_ranges(candidates: DataFrame, ranges: list | None = None) -> Column:
    """Predicate on stored rows: inside the offset range the candidates span in their
    topic partition. Only such rows can collide with a candidate on position.

    Pushed into the scan, it keeps a micro-batch's position check from reading the
    whole stored table. ``ranges`` may pass a :func:`key_ranges` result already at hand.
    """
    ranges = key_ranges(candidates) if ranges is None else ranges
    clauses = [
        (F.col("kafka_topic") == F.lit(r["kafka_topic"]))
        & (F.col("kafka_partition") == F.lit(r["kafka_partition"]))
        & F.col("kafka_offset").between(F.lit(r["lo"]), F.lit(r["hi"]))
        for r in ranges
        if r["kafka_topic"] is not None and r["kafka_partition"] is not None
        and r["lo"] is not None
    ]
    return reduce(lambda a, b: a | b, clauses) if clauses else F.lit(False)


def stored_keys_near(candidates: DataFrame, stored: DataFrame,
                     position_filter: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The stored positions and event ids that match any candidate, found without
    shuffling the stored table.

    The candidates' own keys are broadcast and the stored keys are semi-joined to them
    while scanned, so only matches leave the scan; ``position_filter`` (for example
    :func:`offset_ranges`) prunes the position scan first. Use when the candidates are
    a bounded batch (checked by the caller); the stored side may be any size.
    """
    positions = candidates.select(*POSITION_COLUMNS).distinct()
    ids = candidates.select(event_key(F.col("event_id")).alias(EVENT_KEY)).distinct()
    position_side = stored if position_filter is None else stored.where(position_filter)
    stored_positions = position_side.select(*POSITION_COLUMNS).join(
        F.broadcast(positions), POSITION_COLUMNS, "left_semi"
    )
    stored_ids = stored.select(event_key(F.col("event_id")).alias(EVENT_KEY)).join(
        F.broadcast(ids), EVENT_KEY, "left_semi"
    )
    return stored_positions, stored_ids


def first_wins(candidates: DataFrame, stored_positions: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Rows that first-wins insertion adds to a table from ``candidates``.

    ``candidates`` are decoded rows with ``event_id``, the three position columns and
    ``kafka_timestamp``. ``stored_positions`` holds the table's position columns and
    ``stored_ids`` its lower-case event ids (``_eid``); keys that no candidate has may be left
    out (see :func:`offset_ranges` and :func:`stored_keys_near`). Output rows keep the
    candidates' columns, with the event id in lower case; none collides with a stored row or
    with another on either key.
    """
    columns = candidates.columns
    unblocked = candidates.withColumn(EVENT_KEY, event_key(F.col("event_id"))).join(
        stored_positions.select(*POSITION_COLUMNS), POSITION_COLUMNS, "left_anti"
    )
    # Taking the first arrival before the id check gives the same rows (a stored id
    # removes its whole group either way), but combines a hot id map-side and leaves
    # one row per id for the second join.
    first = (
        unblocked.groupBy(EVENT_KEY)
        .agg(F.min_by(F.struct(*columns), arrival_order()).alias("_row"))
        .join(stored_ids, EVENT_KEY, "left_anti")
    )
    return first.select("_row.*").withColumn("event_id", event_key(F.col("event_id")))


def insertable_rows(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """:func:`first_wins` against the rows of a whole table, of which only the keys are read."""
    return first_wins(candidates, stored, stored.select(event_key(F.col("event_id")).alias(EVENT_KEY)))


def outcome_counts(classified: DataFrame, stored: DataFrame) -> DataFrame:
    """Messages per ingest outcome (``inserted``, ``duplicate_skipped``, ``invalid``)
    for messages read one at a time in arrival order, in one pass over them.

    ``classified`` holds decoded messages with ``reject_reason`` (NULL when storable);
    ``stored`` the table's event ids and positions. An event id gains one insertion
    when it is not stored and at least one of its storable messages sits at a position
    that is not stored; every other storable message is a duplicate. Counting per event
    id needs no first-arrival pick, so the messages are decoded, shuffled by position
    and by event id once each, and never joined back.
    """
    stored_positions = stored.select(*POSITION_COLUMNS).distinct().withColumn(
        "_position_stored", F.lit(True)
    )
    stored_ids = (
        stored.select(event_key(F.col("event_id")).alias(EVENT_KEY)).distinct()
        .withColumn("_id_stored", F.lit(True))
    )
    storable = F.col("reject_reason").isNull()
    per_event = (
        classified.select(
            *POSITION_COLUMNS,
            F.when(storable, event_key(F.col("event_id"))).alias(EVENT_KEY),
            storable.alias("_storable"),
        )
        .join(stored_positions, POSITION_COLUMNS, "left")
        .groupBy(EVENT_KEY)
        .agg(
            F.count(F.lit(1)).alias("_messages"),
            F.count_if(~F.col("_storable")).alias("_invalid"),
            F.max(F.col("_storable") & F.col("_position_stored").isNull()).alias("_open"),
        )
        .join(stored_ids, EVENT_KEY, "left")
    )
    inserts = F.when(
        F.col(EVENT_KEY).isNotNull() & F.col("_open") & F.col("_id_stored").isNull(), 1
    ).otherwise(0)
    totals = per_event.agg(
        F.sum("_invalid").alias("invalid"),
        F.sum(F.col("_messages") - F.col("_invalid")).alias("storable"),
        F.sum(inserts).alias("inserted"),
    )
    return totals.selectExpr(
        "stack(3, 'inserted', inserted, 'duplicate_skipped', storable - inserted, "
        "'invalid', invalid) as (outcome, rows)"
    ).select("outcome", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def position_conflicts(storable: DataFrame, stored: DataFrame) -> DataFrame:
    """Events that can never be stored: rows of other events hold all of their positions.

    ``storable`` are decoded rows that pass every rule of the table ``stored``. One row per
    position of such an event, with the row that holds it (the lowest id if there are several).
    """
    candidates = storable.select(
        *POSITION_COLUMNS, "kafka_timestamp", event_key(F.col("event_id")).alias("event_id"),
        "order_id", "status", "line_total", "event_time",
    )
    holders = stored.groupBy(*POSITION_COLUMNS).agg(F.min_by(
        F.struct(event_key(F.col("event_id")).alias("holder_event_id"), F.col("loaded_at").alias("holder_loaded_at")),
        "id",
    ).alias("_holder"))
    stored_ids = stored.select(event_key(F.col("event_id")).alias("event_id"))
    # Nearly every held position belongs to its own stored event, so few rows pass the id check.
    held = candidates.join(holders, POSITION_COLUMNS).join(stored_ids, "event_id", "left_anti").distinct()
    free = candidates.join(stored.select(*POSITION_COLUMNS), POSITION_COLUMNS, "left_anti").select("event_id")
    lost = held.join(free, "event_id", "left_anti")
    return lost.select(*candidates.columns, "_holder.*")
