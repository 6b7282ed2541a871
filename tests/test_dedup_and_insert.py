from datetime import datetime, timedelta

import brute_force
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderpulse.operators import dedup
from orderpulse.plans import topic

CANDIDATE_SCHEMA = (
    "event_id string, kafka_topic string, kafka_partition int, kafka_offset bigint, "
    "kafka_timestamp timestamp, quantity int"
)
STORED_SCHEMA = "event_id string, kafka_topic string, kafka_partition int, kafka_offset bigint"
T0 = datetime(2026, 3, 2, 9, 0, 0)


def _rows(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def _added(spark, candidates, stored):
    got = dedup.insertable_rows(
        _rows(spark, candidates, CANDIDATE_SCHEMA), _rows(spark, stored, STORED_SCHEMA)
    ).collect()
    return sorted((r["event_id"], r["kafka_partition"], r["kafka_offset"]) for r in got)


def test_sink_cases(spark):
    # Made-up event ids e1, e2 and positions p1 = (t, 0, 1), p2 = (t, 0, 2).
    e1 = ("E1", "t", 0, 1, T0, 1)
    assert _added(spark, [e1], [("e1", "t", 0, 1)]) == []
    assert _added(spark, [("e1", "t", 0, 2, T0, 1)], [("e1", "t", 0, 1)]) == []
    assert _added(spark, [("e2", "t", 0, 1, T0, 1)], [("e1", "t", 0, 1)]) == []
    assert _added(spark, [e1, ("e1", "t", 0, 2, T0 + timedelta(seconds=1), 1)], []) == [("e1", 0, 1)]
    skipped_then_good = [("e2", "t", 0, 1, T0, 1), ("e2", "t", 0, 2, T0 + timedelta(seconds=1), 1)]
    assert _added(spark, skipped_then_good, [("e1", "t", 0, 1)]) == [("e2", 0, 2)]
    assert _added(spark, [], [("e1", "t", 0, 1)]) == []


# Small pools so that ids and positions collide often.
event_ids = st.sampled_from(["a", "A", "b", "c", "d"])
positions = st.tuples(st.sampled_from(["t", "u"]), st.integers(0, 1), st.integers(0, 3))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    messages=st.lists(st.tuples(positions, event_ids, st.integers(0, 5)), max_size=12),
    stored=st.lists(st.tuples(event_ids, positions), max_size=4),
)
def test_first_wins_equals_sequential_insertion(spark, messages, stored):
    # A position carries one payload: the first message drawn for it defines its copies.
    by_position = {}
    for pos, eid, second in messages:
        by_position.setdefault(pos, (eid, second))
    candidates = []
    for pos, _eid, _second in messages:
        eid, second = by_position[pos]
        candidates.append((eid, pos[0], pos[1], pos[2], T0 + timedelta(seconds=second), 1))
    stored_rows = [(eid.lower(), p[0], p[1], p[2]) for eid, p in stored]
    expected = brute_force.first_wins(
        [dict(zip(["event_id", "kafka_topic", "kafka_partition", "kafka_offset", "kafka_timestamp"], c))
         for c in candidates],
        {r[0] for r in stored_rows},
        {r[1:] for r in stored_rows},
    )
    want = sorted((r["event_id"], r["kafka_partition"], r["kafka_offset"]) for r in expected)
    assert _added(spark, candidates, stored_rows) == want
    classified = _rows(spark, candidates, CANDIDATE_SCHEMA).withColumn(
        "reject_reason", F.lit(None).cast("string")
    )
    counts = {r["outcome"]: r["rows"] for r in
              dedup.outcome_counts(classified, _rows(spark, stored_rows, STORED_SCHEMA)).collect()}
    assert counts == {"inserted": len(want), "duplicate_skipped": len(candidates) - len(want),
                      "invalid": 0}


def test_insert_if_absent_rows_match_sequential_insertion(spark, odd_dir):
    envelopes = spark.read.parquet(f"{odd_dir}/order_envelopes.parquet").collect()
    stored = spark.read.parquet(f"{odd_dir}/received_order_events.parquet").collect()
    valid = []
    for e in envelopes:
        if brute_force.reject_reason(e["value"]) is None:
            valid.append({**brute_force.decode_value(e["value"]), "kafka_topic": e["topic"],
                          "kafka_partition": e["partition"], "kafka_offset": e["offset"],
                          "kafka_timestamp": e["timestamp"]})
    expected = brute_force.first_wins(
        valid,
        {r["event_id"].lower() for r in stored},
        {(r["kafka_topic"], r["kafka_partition"], r["kafka_offset"]) for r in stored},
    )
    got = topic.insertable_rows(spark, odd_dir).collect()

    def key(r):
        return (r["event_id"], r["kafka_partition"], r["kafka_offset"], r["line_total"])

    assert sorted(map(key, got)) == sorted(map(key, expected))


def test_dedup_by_event_id_keeps_first_arrival(spark, odd_dir):
    decoded = topic.decode_topic(spark, odd_dir).where("event_id is not null").collect()
    first = {}
    for r in sorted(decoded, key=lambda r: (r["kafka_timestamp"], r["kafka_topic"],
                                            r["kafka_partition"], r["kafka_offset"])):
        first.setdefault(r["event_id"].lower(), (r["kafka_partition"], r["kafka_offset"]))
    got = {r["event_id"]: (r["kafka_partition"], r["kafka_offset"])
           for r in topic.dedup_by_event_id(spark, odd_dir).collect()}
    assert got == first


def test_repeats_are_counted(spark, odd_dir):
    envelopes = spark.read.parquet(f"{odd_dir}/order_envelopes.parquet").collect()
    reads = {}
    for e in envelopes:
        key = (e["topic"], e["partition"], e["offset"])
        reads[key] = reads.get(key, 0) + 1
    got = {(r["topic"], r["partition"], r["offset"]): r["reads"]
           for r in topic.repeated_positions(spark, odd_dir).collect()}
    assert got == {k: v for k, v in reads.items() if v > 1}
    assert topic.dedup_by_position(spark, odd_dir).count() == len(reads)

    per_event = {}
    for e in envelopes:
        eid = brute_force.decode_value(e["value"])["event_id"]
        if eid is not None:
            entry = per_event.setdefault(eid.lower(), [set(), 0])
            entry[0].add((e["topic"], e["partition"], e["offset"]))
            entry[1] += 1
    expected = {k: (len(v[0]), v[1]) for k, v in per_event.items() if len(v[0]) > 1}
    got = {r["event_id"]: (r["positions"], r["deliveries"])
           for r in topic.repeated_event_ids(spark, odd_dir).collect()}
    assert got == expected


def _decoded_rows(spark, data_dir, keep):
    rows = []
    for e in spark.read.parquet(f"{data_dir}/order_envelopes.parquet").collect():
        f = brute_force.decode_value(e["value"])
        row = {**f, "kafka_topic": e["topic"], "kafka_partition": e["partition"],
               "kafka_offset": e["offset"], "kafka_timestamp": e["timestamp"]}
        if keep(e, row):
            rows.append(row)
    return rows


def _signature(r):
    return (r["event_id"], r["kafka_partition"], r["kafka_offset"], r["quantity"], r["line_total"],
            r["status"], r["city"], r["event_time"])
