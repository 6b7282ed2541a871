from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import brute_force
from orderpulse.plans import sales, topic
from orderpulse.schemas import SALES_TABLE_COLUMNS


def _by_window(rows):
    return {r["window_start"]: (r["orders_count"], r["items_count"], r["revenue"]) for r in rows}


def _brute_force_sales(spark, data_dir):
    windows = defaultdict(lambda: [set(), 0, Decimal("0.00")])
    for e in spark.read.parquet(f"{data_dir}/order_envelopes.parquet").collect():
        f = brute_force.decode_value(e["value"])
        if (f["event_id"] is None or f["quantity"] is None or f["quantity"] <= 0
                or f["line_total"] is None or f["line_total"] < 0 or f["status"] != "paid"
                or f["event_time"] is None):
            continue
        w = windows[f["event_time"].replace(second=0, microsecond=0)]
        if f["order_id"] is not None:
            w[0].add(f["order_id"])
        w[1] += f["quantity"]
        w[2] += f["line_total"]
    return {k: (len(v[0]), v[1], v[2]) for k, v in windows.items()}


def test_minute_sales_batch_matches_brute_force(spark, odd_dir):
    expected = _brute_force_sales(spark, odd_dir)
    got = sales.minute_sales_batch(spark, odd_dir)
    assert got.columns == ["window_start", "window_end", "orders_count", "items_count", "revenue"]
    assert _by_window(got.collect()) == expected
    approx = {r["window_start"]: r for r in sales.minute_sales_approx(spark, odd_dir).collect()}
    assert set(approx) == set(expected)
    for start, (orders, items, revenue) in expected.items():
        assert approx[start]["items_count"] == items and approx[start]["revenue"] == revenue
        assert abs(approx[start]["orders_count"] - orders) <= max(2, 0.2 * orders)


def test_approx_error_is_consistent(spark, sf_small):
    for r in sales.approx_orders_error(spark, sf_small).collect():
        assert r["abs_error"] == abs(r["approx_orders"] - r["exact_orders"])
        assert r["abs_error"] <= max(2, 0.2 * r["exact_orders"])
        if r["exact_orders"] == 0:
            assert r["rel_error"] is None
        else:
            assert abs(r["rel_error"] - r["abs_error"] / r["exact_orders"]) < 1e-12


def test_mart_rebuild_and_reconciliation(spark, sf_small):
    marts = {r["window_start"]: r for r in spark.read.parquet(f"{sf_small}/minute_sales_marts.parquet").collect()}
    recomputed = _by_window(sales.recomputed_from_stored(spark, sf_small).collect())
    rebuilt = sales.mart_rebuild_from_stored(spark, sf_small)
    assert rebuilt.columns == SALES_TABLE_COLUMNS
    rows = {r["window_start"]: r for r in rebuilt.collect()}
    assert set(rows) == set(marts) | set(recomputed)
    for start, r in rows.items():
        if start in recomputed:
            assert (r["orders_count"], r["items_count"], r["revenue"]) == recomputed[start]
        else:
            assert r == marts[start]
    verdicts = {r["window_start"]: r["verdict"] for r in sales.mart_reconciliation(spark, sf_small).collect()}
    assert set(verdicts) == set(marts) | set(recomputed)
    for start, verdict in verdicts.items():
        if start not in marts:
            assert verdict == "events_only"
        elif start not in recomputed:
            assert verdict == "mart_only"
        else:
            m = marts[start]
            same = (m["orders_count"], m["items_count"], m["revenue"]) == recomputed[start]
            assert verdict == ("match" if same else "differs")


def test_latest_windows(spark, sf_small):
    marts = spark.read.parquet(f"{sf_small}/minute_sales_marts.parquet").collect()
    newest = sorted(marts, key=lambda r: r["window_start"], reverse=True)[:10]
    got = sales.latest_windows(spark, sf_small).collect()
    assert [r["window_start"] for r in got] == [r["window_start"] for r in newest]


def test_results_do_not_depend_on_the_session_time_zone(spark, odd_dir):
    utc = sorted(map(tuple, sales.minute_sales_batch(spark, odd_dir).collect()))
    decoded_utc = sorted(map(tuple, topic.late_arrival_audit(spark, odd_dir).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(map(tuple, sales.minute_sales_batch(spark, odd_dir).collect())) == utc
        assert sorted(map(tuple, topic.late_arrival_audit(spark, odd_dir).collect())) == decoded_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parquet_sales_upsert_is_replay_safe(spark, scratch):
    from orderpulse.sinks.tables import SalesTable

    schema = "window_start timestamp, window_end timestamp, orders_count bigint, items_count bigint, revenue decimal(18,2)"
    w = [datetime(2026, 1, 1, 10, m) for m in range(4)]
    table = SalesTable(spark, f"{scratch}/sales")
    first = spark.createDataFrame([(w[0], w[1], 2, 4, Decimal("40.00")), (w[1], w[2], 1, 2, Decimal("20.00"))], schema)
    second = spark.createDataFrame([(w[0], w[1], 3, 6, Decimal("60.00")), (w[2], w[3], 1, 2, Decimal("20.00"))], schema)
    table.upsert(first, 0, 0)
    table.upsert(second, 0, 1)
    once = sorted(tuple(r)[:6] for r in table.read().collect())
    table.upsert(second, 0, 1)
    assert sorted(tuple(r)[:6] for r in table.read().collect()) == once
    assert once == [
        (w[0], w[1], 3, 6, Decimal("60.00"), 1),
        (w[1], w[2], 1, 2, Decimal("20.00"), 0),
        (w[2], w[3], 1, 2, Decimal("20.00"), 1),
    ]
    fresh_run = SalesTable(spark, f"{scratch}/sales")
    fresh_run.upsert(first, 1, 0)
    assert {r["window_start"]: r["revenue"] for r in fresh_run.read().collect()}[w[0]] == Decimal("40.00")
