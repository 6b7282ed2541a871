import collections
import datetime

import duckdb
import pytest

from orderpulse.plans import sales, topic
from orderpulse.plans.reference import reference_sql
TABLES = ["order_envelopes", "loaded_order_events", "received_order_events", "consumer_offsets",
          "minute_sales_marts"]


def _norm(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, bytearray):
        return bytes(value)
    return value


@pytest.fixture(scope="module")
def duck(odd_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'America/New_York'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{odd_dir}/{table}.parquet')")
    yield con
    con.close()


def test_offset_slice_bounds(spark, odd_dir):
    got = topic.offset_slice(spark, odd_dir, {0: 10, 3: 5}, {0: 20, 1: 0}).collect()
    envelopes = spark.read.parquet(f"{odd_dir}/order_envelopes.parquet").collect()
    start, end = {0: 10, 3: 5}, {0: 20, 1: 0}
    expected = [
        e for e in envelopes
        if e["topic"] == "order-events"
        and e["offset"] >= start.get(e["partition"], -1)
        and e["offset"] < end.get(e["partition"], 2**62)
    ]
    assert collections.Counter(map(tuple, got)) == collections.Counter(map(tuple, expected))
    assert all(r["partition"] != 1 for r in got)
