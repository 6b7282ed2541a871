from datetime import timedelta
from decimal import Decimal

import brute_force

from orderpulse.functions.encode import encode_events
from orderpulse.operators.decode import decode_envelopes
from orderpulse.plans import reports, topic
from orderpulse.schemas import EVENT_FIELDS


def _per_position(spark, data_dir):
    seen = {}
    for e in spark.read.parquet(f"{data_dir}/order_envelopes.parquet").collect():
        key = (e["topic"], e["partition"], e["offset"])
        entry = seen.setdefault(key, [e, 0])
        entry[1] += 1
    return seen


def test_encoded_events_decode_to_the_same_fields(spark, sf_small):
    stored = spark.read.parquet(f"{sf_small}/loaded_order_events.parquet")
    messages = topic.encode_stored_events(spark, sf_small)
    assert messages.columns == ["key", "value", "topic"]
    assert [f.dataType.simpleString() for f in messages.schema.fields] == ["binary", "binary", "string"]
    envelopes = encode_events(stored).selectExpr(
        "key", "value", "topic", "0 as partition", "cast(monotonically_increasing_id() as bigint) as offset",
        "cast(null as timestamp) as timestamp",
    )
    decoded = {tuple(r[f] for f in EVENT_FIELDS) for r in decode_envelopes(envelopes).collect()}
    original = {tuple(r[f] for f in EVENT_FIELDS) for r in stored.collect()}
    assert decoded == original
    keys = {r["key"].decode() for r in messages.collect()}
    assert keys == {str(r["order_id"]) for r in stored.collect()}


def test_constraint_audit_matches_brute_force(spark, odd_dir):
    positions = _per_position(spark, odd_dir)
    counts = dict.fromkeys(
        [f"{f}_null" for f in brute_force.REQUIRED]
        + ["event_id_not_uuid", "quantity_not_positive", "unit_price_negative",
           "line_total_negative", "event_id_repeated", "position_repeated"], 0)
    ids = {}
    for key, (e, reads) in positions.items():
        f = brute_force.decode_value(e["value"])
        for name in brute_force.REQUIRED:
            counts[f"{name}_null"] += f[name] is None
        if f["event_id"] is not None:
            counts["event_id_not_uuid"] += not brute_force.UUID.fullmatch(f["event_id"])
            ids[f["event_id"].lower()] = ids.get(f["event_id"].lower(), 0) + 1
        counts["quantity_not_positive"] += f["quantity"] is not None and f["quantity"] <= 0
        counts["unit_price_negative"] += f["unit_price"] is not None and f["unit_price"] < 0
        counts["line_total_negative"] += f["line_total"] is not None and f["line_total"] < 0
        counts["position_repeated"] += reads > 1
    counts["event_id_repeated"] = sum(n for n in ids.values() if n > 1)
    got = {r["rule"]: r["violations"] for r in topic.constraint_audit(spark, odd_dir).collect()}
    assert got == counts


def test_late_arrivals_and_total_mismatches(spark, odd_dir):
    late, mismatched = {}, {}
    for key, (e, _reads) in _per_position(spark, odd_dir).items():
        f = brute_force.decode_value(e["value"])
        if f["event_time"] is not None and e["timestamp"] - f["event_time"] > timedelta(minutes=2):
            late[key] = (e["timestamp"] - f["event_time"]).total_seconds()
        passes = (f["event_id"] is not None and f["quantity"] is not None and f["quantity"] > 0
                  and f["unit_price"] is not None and f["unit_price"] >= 0
                  and f["line_total"] is not None and f["line_total"] >= 0)
        if passes and f["line_total"] != f["quantity"] * f["unit_price"]:
            mismatched[key] = f["line_total"] - f["quantity"] * f["unit_price"]
    got = {(r["kafka_topic"], r["kafka_partition"], r["kafka_offset"]): r["lateness_seconds"]
           for r in topic.late_arrival_audit(spark, odd_dir).collect()}
    assert got.keys() == late.keys()
    assert all(abs(got[k] - late[k]) < 1e-6 for k in late)
    rows = topic.line_total_mismatch_audit(spark, odd_dir).collect()
    assert {(r["kafka_topic"], r["kafka_partition"], r["kafka_offset"]): r["difference"] for r in rows} == mismatched
    assert all(r["expected_total"] == r["quantity"] * r["unit_price"] for r in rows)
    assert all(isinstance(r["difference"], Decimal) for r in rows)


def test_consumer_lag(spark, odd_dir):
    envelopes = spark.read.parquet(f"{odd_dir}/order_envelopes.parquet").collect()
    got = {(r["group_id"], r["partition"]): r for r in topic.consumer_lag(spark, odd_dir).collect()}
    offsets = spark.read.parquet(f"{odd_dir}/consumer_offsets.parquet").collect()
    assert len(got) == len(offsets)
    for o in offsets:
        mine = [e["offset"] for e in envelopes if (e["topic"], e["partition"]) == (o["topic"], o["partition"])]
        r = got[(o["group_id"], o["partition"])]
        end = max(mine) + 1 if mine else None
        assert r["end_offset"] == end
        assert r["offset_lag"] == (None if end is None else max(end - o["committed_offset"], 0))
        assert r["pending"] == len({x for x in mine if x >= o["committed_offset"]})


def test_table_reports(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/received_order_events.parquet").collect()
    loaded = spark.read.parquet(f"{sf_small}/loaded_order_events.parquet").collect()
    counts = {r["table_name"]: r["row_count"] for r in reports.table_row_counts(spark, sf_small).collect()}
    assert counts == {"raw_order_events": len(raw), "spark_order_events": len(loaded)}
    batches = {r["spark_batch_id"]: r["rows"] for r in reports.batch_row_counts(spark, sf_small).collect()}
    assert sum(batches.values()) == len(loaded)

    by_raw = {r["event_id"].lower(): (r["kafka_partition"], r["kafka_offset"]) for r in raw}
    by_loaded = {r["event_id"].lower(): (r["kafka_partition"], r["kafka_offset"]) for r in loaded}
    expected = {}
    for eid in by_raw.keys() | by_loaded.keys():
        if eid not in by_loaded:
            expected[eid] = "raw_only"
        elif eid not in by_raw:
            expected[eid] = "validated_only"
        elif by_raw[eid] != by_loaded[eid]:
            expected[eid] = "moved"
    got = {r["event_id"]: r["verdict"] for r in reports.raw_validated_reconciliation(spark, sf_small).collect()}
    assert got == expected
