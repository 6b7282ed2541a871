import contextlib
import io
from decimal import Decimal

import brute_force
from edge_records import EXPECTED, edge_envelopes
from pyspark.sql import functions as F

from orderpulse.operators import quality
from orderpulse.operators.decode import decode_envelopes
from orderpulse.plans import topic
from orderpulse.schemas import DECODED_COLUMNS


def test_edge_records_follow_each_reader_rule(spark):
    decoded = decode_envelopes(edge_envelopes(spark), keep_payload=True)
    classified = quality.with_raw_reject_reason(decoded).select(
        "kafka_offset",
        quality.ingest_filter_condition().alias("ingest"),
        quality.sales_filter_condition().alias("sales"),
        "reject_reason",
    )
    got = {r["kafka_offset"]: (r["ingest"], r["sales"], r["reject_reason"]) for r in classified.collect()}
    assert got == EXPECTED


def test_decoded_types_and_values(spark):
    rows = {r["kafka_offset"]: r for r in decode_envelopes(edge_envelopes(spark)).collect()}
    assert rows[2]["city"] is None and rows[2]["event_id"] is not None
    assert rows[8]["unit_price"] == Decimal("0.00")
    assert rows[12]["quantity"] is None and rows[12]["order_id"] == 12
    assert rows[11]["event_time"] is None and rows[11]["status"] == "paid"
    assert rows[17]["event_time"].isoformat() == "2026-01-01T10:01:00"
    assert all(rows[19][c] is None for c in ["event_id", "order_id", "event_time"])
    assert rows[20]["event_id"] is None and rows[20]["message_key"] == "20"


def test_mistyped_and_rounded_fields(spark):
    # Made-up payloads exercising number typing, rounding and time forms.
    payloads = [
        b'{"event_id":"x","quantity":2.0,"order_id":"7","unit_price":"123.455","line_total":-0.004}',
        b'{"event_id":"x","quantity":3000000000,"unit_price":1e14,"event_time":1772434814}',
        b'{"event_id":"x","status":" paid\\t","city":"\\u00e9","event_time":"2026-03-02T06:41:18"}',
        b'{"event_id":"caf\xc3\xa9 \xff","event_time":"2026-03-02T09:41:18.5+03:00"}',
    ]
    df = spark.createDataFrame(
        [(None, p, "order-events", 0, i, None) for i, p in enumerate(payloads)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    rows = {r["kafka_offset"]: r for r in decode_envelopes(df).collect()}
    assert rows[0]["quantity"] is None and rows[0]["order_id"] is None
    assert rows[0]["unit_price"] == Decimal("123.46") and rows[0]["line_total"] == Decimal("0.00")
    assert rows[1]["quantity"] is None and rows[1]["unit_price"] is None
    assert rows[1]["event_time"].isoformat() == "2026-03-02T07:00:14"
    assert rows[2]["status"] == " paid\t" and rows[2]["city"] == "é"
    assert rows[2]["event_time"].isoformat() == "2026-03-02T06:41:18"
    assert rows[3]["event_id"] == "café �"
    assert rows[3]["event_time"].isoformat() == "2026-03-02T06:41:18.500000"
    assert rows[3]["message_key"] is None


def test_decode_matches_brute_force_on_odd_rows(spark, odd_dir):
    envelopes = spark.read.parquet(f"{odd_dir}/order_envelopes.parquet").collect()
    decoded = topic.decode_topic(spark, odd_dir)
    assert decoded.columns == DECODED_COLUMNS
    got = {(r["kafka_partition"], r["kafka_offset"]): r for r in decoded.collect()}
    assert decoded.count() == len(envelopes)
    for e in envelopes:
        expected = brute_force.decode_value(e["value"])
        row = got[(e["partition"], e["offset"])]
        assert {f: row[f] for f in brute_force.FIELDS} == expected, (e["partition"], e["offset"])


def test_reject_events_match_brute_force_on_odd_rows(spark, odd_dir):
    envelopes = spark.read.parquet(f"{odd_dir}/order_envelopes.parquet").collect()
    expected = {}
    for e in envelopes:
        reason = brute_force.reject_reason(e["value"])
        if reason is not None:
            payload = None if e["value"] is None else e["value"].decode("utf-8", "replace")
            expected[(e["topic"], e["partition"], e["offset"])] = (payload, reason)
    rejects = topic.reject_events(spark, odd_dir).collect()
    got = {(r["kafka_topic"], r["kafka_partition"], r["kafka_offset"]): (r["payload"], r["reject_reason"])
           for r in rejects}
    assert len(rejects) == len(got)
    assert got == expected
    counts = {r["reject_reason"]: r["positions"] for r in topic.reject_reason_counts(spark, odd_dir).collect()}
    assert sum(counts.values()) == len(expected)


def test_validated_rejects_only_cover_rows_passing_the_filter(spark, odd_dir):
    rejects = topic.validated_reject_events(spark, odd_dir)
    reasons = {r["reject_reason"] for r in rejects.collect()}
    assert reasons <= {"null_or_mistyped", "bad_uuid"}
    passed = topic.valid_ingest_events(spark, odd_dir).select(
        "kafka_topic", "kafka_partition", "kafka_offset"
    )
    assert rejects.join(passed, ["kafka_topic", "kafka_partition", "kafka_offset"], "left_anti").count() == 0


def test_filters_keep_repeats_and_follow_rules(spark, odd_dir):
    decoded = topic.decode_topic(spark, odd_dir)
    valid = topic.valid_ingest_events(spark, odd_dir)
    paid = topic.paid_sales_events(spark, odd_dir)
    assert valid.where(~quality.ingest_filter_condition()).count() == 0
    assert paid.where(F.col("status") != "paid").count() == 0
    assert decoded.where(quality.sales_filter_condition()).count() == paid.count()
    assert decoded.where(quality.ingest_filter_condition()).count() == valid.count()


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_single_parse_per_payload(spark, odd_dir):
    plan = physical_plan(topic.valid_ingest_events(spark, odd_dir))
    assert plan.count("from_json") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


BATCH_JOBS = [
    topic.decode_topic, topic.valid_ingest_events, topic.paid_sales_events, topic.dedup_by_event_id,
    topic.dedup_by_position, topic.insertable_rows, topic.reject_events, topic.reject_reason_counts,
    topic.constraint_audit, topic.repeated_event_ids, topic.repeated_positions,
    topic.line_total_mismatch_audit, topic.late_arrival_audit, topic.watermark_dropped_events,
    topic.validated_reject_events, topic.consumer_lag, topic.partition_load,
]
