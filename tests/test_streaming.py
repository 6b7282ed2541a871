import json

import pytest
from datetime import datetime, timedelta
from orderpulse.operators.lateness import watermark_drops
from orderpulse.plans import sales
from orderpulse.schemas import ENVELOPE_SCHEMA, SALES_TABLE_COLUMNS
from orderpulse.sinks.tables import SalesTable
from orderpulse.sources.topic import stream_topic_dump
from orderpulse.streaming.jobs import start_minute_sales
from orderpulse.streaming.runner import AVAILABLE_NOW, await_all

BROKER_T0 = datetime(2026, 1, 1, 10, 0, 0)

# One file per micro-batch: (order id, event time). Made up for the test.
TRACE = [
    [(1, "2026-01-01T10:00:10+00:00"), (1, "2026-01-01T10:00:59.999999+00:00"),
     (2, "2026-01-01T10:01:00+00:00"), (9, None)],
    [(3, "2026-01-01T10:03:30+00:00")],
    [(4, "2026-01-01T10:00:20+00:00")],
    [(5, "2026-01-01T10:00:30+00:00"), (6, "2026-01-01T10:01:05+00:00")],
]


def _trace_rows():
    rows, offset = [], 0
    for batch, events in enumerate(TRACE):
        for order_id, event_time in events:
            event = {
                "event_id": f"00000000-0000-4000-8000-{offset:012d}",
                "order_id": order_id, "customer_id": 1, "product_id": 1, "quantity": 2,
                "unit_price": 10.0, "line_total": 20.0, "status": "paid", "city": None,
                "event_time": event_time,
            }
            rows.append((batch, (str(order_id).encode(), json.dumps(event).encode(), "order-events",
                                 0, offset, BROKER_T0 + timedelta(seconds=10 * batch))))
            offset += 1
    return rows


def test_stream_in_one_batch_equals_batch_figures(spark, sf_small):
    marts = {r["window_start"]: r for r in spark.read.parquet(f"{sf_small}/minute_sales_marts.parquet").collect()}
    batch = {r["window_start"]: tuple(r)[2:] for r in sales.minute_sales_batch(spark, sf_small).collect()}
    stream = sales.minute_sales_stream_exact(spark, sf_small)
    assert stream.columns == SALES_TABLE_COLUMNS
    for r in stream.collect():
        if r["window_start"] in batch:
            assert (r["orders_count"], r["items_count"], r["revenue"]) == batch[r["window_start"]]
        else:
            assert r == marts[r["window_start"]]


def test_on_invalid_fail_stops_before_writing(spark, scratch):
    import pytest
    from edge_records import edge_envelopes

    from orderpulse.sinks.tables import RejectsTable, validated_event_table
    from orderpulse.streaming.jobs import InvalidMessages, ingest_validated_batch

    table = validated_event_table(spark, f"{scratch}/events")
    rejects = RejectsTable(spark, f"{scratch}/rejects")
    with pytest.raises(InvalidMessages, match="null_or_mistyped at order-events/0/10"):
        ingest_validated_batch(edge_envelopes(spark), 0, 0, table, rejects, on_invalid="fail")
    assert table.read().count() == 0
    written = ingest_validated_batch(edge_envelopes(spark), 0, 0, table, rejects)
    assert written == 8
    assert {r["kafka_offset"] for r in rejects.read().collect()} == {10, 11, 13}


def test_bytes_per_trigger_splits_a_backlog(spark, scratch):
    rows = [r for _, r in _trace_rows()]
    for i in range(3):
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/topic/f{i}")
    table = SalesTable(spark, f"{scratch}/sales")
    query = start_minute_sales(
        stream_topic_dump(spark, f"{scratch}/topic/*/*.parquet", max_bytes_per_trigger=1),
        table, f"{scratch}/checkpoint", trigger=AVAILABLE_NOW,
    )
    await_all([query])
    assert len([p for p in query.recentProgress if p.numInputRows]) == 3


def test_approximate_stream_on_odd_rows(spark, odd_dir):
    marts = {r["window_start"]: r for r in spark.read.parquet(f"{odd_dir}/minute_sales_marts.parquet").collect()}
    exact = {r["window_start"]: r for r in sales.minute_sales_batch(spark, odd_dir).collect()}
    stream = {r["window_start"]: r for r in sales.minute_sales_stream(spark, odd_dir).collect()}
    assert set(stream) == set(marts) | set(exact)
    for start, r in stream.items():
        if start in exact:
            e = exact[start]
            assert (r["items_count"], r["revenue"]) == (e["items_count"], e["revenue"])
            assert abs(r["orders_count"] - e["orders_count"]) <= max(2, 0.2 * e["orders_count"])
            assert r["spark_batch_id"] == 0
        else:
            assert r == marts[start]
