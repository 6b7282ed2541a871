"""Waits for shipment, product pairs and field profiles against plain Python, on small made-up rows."""

import collections
import datetime
import itertools
import json
import random

import pytest
from pyspark.sql import functions as F

from orderpulse.operators.baskets import payment_to_shipment, products_bought_together
from orderpulse.operators.profile import field_types, marked_fields, payload_field_profile
from orderpulse.plans import sales, topic
from orderpulse.sinks.board import ProductBoard
from orderpulse.sinks.tables import validated_event_table
from test_raw_restart import envelopes

START = datetime.datetime(2026, 3, 2, 6)
EVENTS = "id long, event_id string, order_id long, product_id long, line_total decimal(14,2), status string, event_time timestamp"


def events(spark, rows):
    """Rows of (order, product, status, seconds after the start)."""
    return spark.createDataFrame([
        (i, f"e{i}", order, product, None, status, None if at is None else START + datetime.timedelta(seconds=at))
        for i, (order, product, status, at) in enumerate(rows)], EVENTS)


@pytest.mark.parametrize("slice_seconds", [1, 60, 86400])
def test_payments_find_the_next_shipment(spark, slice_seconds):
    draw = random.Random(5)
    rows = [(draw.choice([1, 1, 1, 2, 3, None]), 1, draw.choice(["paid", "shipped", "Paid", "created"]), draw.choice([None, *range(0, 400, 7)]))
            for _ in range(300)]
    got = {r["id"]: (r["shipped_id"], r["wait_seconds"]) for r in payment_to_shipment(events(spark, rows), slice_seconds).collect()}
    expected = {}
    for i, (order, _, status, at) in enumerate(rows):
        if status == "paid":
            later = [(t, j) for j, (o, _, s, t) in enumerate(rows)
                     if s == "shipped" and None not in (order, at, t) and o == order and t >= at]
            expected[i] = (min(later)[1], float(min(later)[0] - at)) if later else (None, None)
    assert got == expected


@pytest.mark.parametrize("orders", [
    {},
    {1: [1, 2, 3]},
    {1: range(40), 2: [3, 5], 3: [5, 3, 3, 7]},
    {1: range(20), 2: range(10, 30), 3: range(15, 20), 4: [None, 15]},
])
def test_pairs_of_products(spark, orders):
    rows = [(order, product, "created", 0) for order, products in orders.items() for product in products]
    pairs, held = collections.Counter(), collections.Counter()
    for products in orders.values():
        known = sorted({p for p in products if p is not None})
        pairs.update(itertools.combinations(known, 2))
        held.update(known)
    expected = sorted((a, b, n, held[a], held[b]) for (a, b), n in pairs.items() if n > 1)
    assert sorted(map(tuple, products_bought_together(events(spark, rows)).collect())) == expected


def json_fields(text):
    """Distinct (field, type) of a JSON object, repeated fields included."""
    kinds = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    outer = json.loads(text, object_pairs_hook=lambda pairs: dict(enumerate(pairs)), parse_int=lambda _: 1, parse_float=lambda _: 1.5)
    return {(name, {int: "integer", float: "decimal"}.get(type(value)) or kinds[type(value)]) for name, value in outer.values()}


def test_field_types_of_odd_objects(spark):
    texts = ['{}', '{"a":1,"a":"1","\\u0061":2.0,"a":1}', '{"":"","s":"s","n":"null","t":"true","o":"{}","l":"["}',
             '{"q":"a\\"b\\\\","\\"":-0,"e":1E5,"big":123456789012345678901234567890}',
             ' { "o" : {"a":{"b":"c"}} , "l":["]",{"x":1}], "n":null, "t":false, "城":"é" } ',
             json.dumps({"long": 'x\\"' * 200_000})]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").select(F.explode(marked_fields(F.col("t"))).alias("m"))
    assert [{tuple(f) for f in r["f"]} for r in frame.select(field_types(F.col("m")).alias("f")).collect()] == [json_fields(t) for t in texts]


def test_profile_counts_positions_once(spark):
    messages = envelopes(spark, ['{"a":1,"b":2}', '{"b":3, "a":4}', '{"A":1}', '[1]', '{"a":1} x', '', '7', '{"event_id":null}'])
    got = {(r["field"], r["json_type"], r["known"]): r["messages"] for r in payload_field_profile(messages.union(messages)).collect()}
    assert got == {("a", "integer", False): 2, ("b", "integer", False): 2, ("A", "integer", False): 1, ("event_id", "null", True): 1}


def test_profile_of_the_topic(spark, odd_dir):
    objects = {}
    rejected = {(r["kafka_partition"], r["kafka_offset"]) for r in topic.reject_events(spark, odd_dir)
                .where("reject_reason IN ('unparseable', 'not_object')").collect()}
    for e in spark.read.parquet(f"{odd_dir}/order_envelopes.parquet").where("topic = 'order-events'").collect():
        if (e["partition"], e["offset"]) not in rejected:
            objects[e["partition"], e["offset"]] = (bytes(e["value"]).decode(), e["timestamp"])
    seen = collections.defaultdict(list)
    for text, time in objects.values():
        for found in json_fields(text):
            seen[found].append(time)
    got = {(r["field"], r["json_type"]): (r["messages"], r["first_seen"], r["last_seen"])
           for r in topic.payload_field_profile(spark, odd_dir).collect()}
    assert got == {found: (len(times), min(times), max(times)) for found, times in seen.items()}


def test_a_stop_between_sales_and_ranks_is_made_good(spark, odd_dir, scratch, monkeypatch):
    """A new run ranks the windows whose sales an earlier run had stored but not ranked."""
    stored = spark.read.parquet(f"{odd_dir}/loaded_order_events.parquet")
    events_, board = validated_event_table(spark, f"{scratch}/events"), ProductBoard(spark, f"{scratch}/board")
    events_.rows.write(stored, 0, 0)
    monkeypatch.setattr(board, "_rank", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError):
        board.catch_up(events_, 0, 0)
    monkeypatch.undo()
    board.catch_up(events_, 1, 0)
    whole = sales.stored_paid_events(stored).groupBy(F.window("event_time", "15 minutes", "5 minutes")).agg(F.countDistinct("product_id").alias("n"))
    assert board.read().count() == sum(min(10, r["n"]) for r in whole.collect())
