"""Raw ingest of a dump whose later files hold earlier offsets, and ids, rejects and strict payloads."""

import json
import uuid

import pytest
from pyspark.sql import functions as F

from orderpulse.operators.decode import decode_envelopes
from orderpulse.operators.quality import with_raw_reject_reason
from orderpulse.sinks.tables import GroupOffsets, HeldProgress, RejectsTable, raw_event_table
from orderpulse.sources.topic import stream_topic_dump
from orderpulse.streaming.jobs import start_raw_ingest

ENVELOPE = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def event(**changes):
    """A made-up valid order event."""
    fields = {"event_id": str(uuid.uuid4()), "order_id": 1, "customer_id": 2, "product_id": 3, "quantity": 1,
              "unit_price": 10.0, "line_total": 10.0, "status": "paid", "city": None, "event_time": "2026-03-02T06:00:00Z"}
    return json.dumps(fields | changes)


def envelopes(spark, payloads, first=0):
    rows = [(b"1", bytearray(p.encode()), "order-events", 0, first + i) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE.rsplit(",", 1)[0]).withColumn("timestamp", F.lit("2026-03-02 06:00:00").cast("timestamp"))


@pytest.mark.parametrize("same_checkpoint", [True, False])
def test_later_files_with_earlier_offsets_are_read_after_a_restart(spark, scratch, same_checkpoint):
    table = raw_event_table(spark, f"{scratch}/raw")
    rejects, offsets = RejectsTable(spark, f"{scratch}/rejects"), GroupOffsets(spark, f"{scratch}/offsets")
    held = HeldProgress(offsets)
    for run, first in enumerate((10, 0)):
        envelopes(spark, [event() for _ in range(10)], first).coalesce(1).write.mode("append").parquet(f"{scratch}/dump")
        start_raw_ingest(stream_topic_dump(spark, f"{scratch}/dump/*.parquet"), table, rejects, offsets,
                         f"{scratch}/checkpoint{0 if same_checkpoint else run}", trigger={"availableNow": True},
                         progress=held).awaitTermination()
    held.release()
    rows = table.read().collect()
    assert sorted(r["kafka_offset"] for r in rows) == list(range(20))
    assert sorted(r["id"] for r in rows) == list(range(20))
    assert list(offsets.committed("order-events-postgres-consumer").values()) == [20]


def test_ids_do_not_repeat_when_a_run_stops_before_its_rows_are_written(spark, scratch, monkeypatch):
    table = raw_event_table(spark, f"{scratch}/raw")
    rows = decode_envelopes(envelopes(spark, [event() for _ in range(6)]))
    stamps = {"received_at": F.current_timestamp()}
    monkeypatch.setattr(table.rows, "write", lambda *_: (_ for _ in ()).throw(OSError("disk")))
    with pytest.raises(OSError):
        table.insert_if_absent(rows, 0, 0, stamps)
    monkeypatch.undo()
    table.insert_if_absent(rows, 1, 0, stamps)
    assert sorted(r["id"] for r in table.read().collect()) == list(range(6, 12))


@pytest.mark.parametrize("payload, reason", [
    (event() + " junk", "unparseable"),
    (event() + event(), "unparseable"),
    ("[1] junk", "unparseable"),
    ("12 abc", "unparseable"),
    ('{"a":1} xx', "unparseable"),
    (event() + ",null] x", "unparseable"),
    (event(tags=["a]", "]"]), None),
    ("[1]", "not_object"),
    ("12", "not_object"),
    ('{"a":1}', "missing_field"),
    (event(event_time="12:30"), "null_or_mistyped"),
    (event(event_time=" 2026-03-02T06:00:00Z "), "null_or_mistyped"),
    (event(event_time="2026-03-02T06:00:00 Europe/Paris"), "null_or_mistyped"),
    (event(event_id=str(uuid.uuid4()) + "\n"), "bad_uuid"),
    (event(event_time=1772431200), None),
    (event(event_time="2026-03-02T06:00:00.123+03:00"), None),
    (event(event_time="2026-03-02T06:00:00"), None),
    (event(event_time="2026-03-02T06:00:00+0300"), None),
    (event(event_time="2026-03-02T06:00:00+03"), None),
    (event(event_time="2026-03-02T06:00Z"), None),
    (event(event_time="2026-03-02T06:00:00.123456789Z"), None),
])
def test_payloads_are_read_strictly(spark, payload, reason):
    row = with_raw_reject_reason(decode_envelopes(envelopes(spark, [payload]), keep_payload=True)).first()
    assert row["reject_reason"] == reason
