"""Repaired rejects, and the archive and order streams over several batches with a replay."""

import collections
import uuid

import pytest

from orderpulse.operators.decode import decode_envelopes
from orderpulse.operators.repair import repair_events
from orderpulse.plans import sales
from orderpulse.sinks.archive import TopicArchive
from test_raw_restart import envelopes, event


@pytest.mark.parametrize("quantity, repaired", [
    (2, 2), (2.0, 2), ("2", 2), (" +2\t", 2), ("-2", -2), ("\u00a02", 2),
    ("2.0", None), (2.5, None), ("two", None), ("", None), (None, None), (True, None), (3_000_000_000, None),
    ("3000000000", None),
])
def test_integers_are_repaired(spark, quantity, repaired):
    messages = decode_envelopes(envelopes(spark, [event(quantity=quantity)]), keep_payload=True)
    row = repair_events(messages).first()
    assert (row["quantity"], row["order_id"]) == (repaired, 1)


def test_large_integers_keep_every_digit(spark):
    messages = decode_envelopes(envelopes(spark, [event(order_id="9007199254740993")]), keep_payload=True)
    assert repair_events(messages).first()["order_id"] == 9007199254740993


def test_event_ids_get_their_hyphens_back(spark):
    bare = uuid.uuid4()
    messages = decode_envelopes(envelopes(spark, [event(event_id=bare.hex.upper())]), keep_payload=True)
    assert repair_events(messages).first()["event_id"] == str(bare)


def _stop_after_write(batch_df, batch_id, write):
    write(batch_df, batch_id)
    raise RuntimeError("stopped before the batch was committed")


def test_archive_keeps_messages_unchanged(spark, odd_dir, scratch):
    topic = spark.read.parquet(f"{odd_dir}/order_envelopes.parquet")
    archive = TopicArchive(spark, f"{scratch}/archive")
    archive.add(topic, 0, 0)
    kept = archive.read().select(*topic.columns)
    assert kept.count() == topic.distinct().count()
    assert kept.exceptAll(topic.distinct()).count() == 0
