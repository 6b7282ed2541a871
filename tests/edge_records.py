"""Hand-made order events covering each validity rule, one per offset of partition 0.

All ids, cities and amounts here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from orderpulse.schemas import ENVELOPE_SCHEMA

BASE_TIME = datetime(2026, 1, 1, 10, 0, 30, tzinfo=timezone.utc)


def base_event(n: int) -> dict:
    return {
        "event_id": f"00000000-0000-4000-8000-{n:012d}",
        "order_id": n,
        "customer_id": 1,
        "product_id": 1,
        "quantity": 2,
        "unit_price": 10.0,
        "line_total": 20.0,
        "status": "paid",
        "city": "Oslo",
        "event_time": "2026-01-01T10:00:30+00:00",
    }


def _payload(n: int):
    e = base_event(n)
    if n == 2:
        del e["city"]
    elif n == 3:
        e["status"] = "created"
    elif n == 4:
        e["status"] = "PAID"
    elif n == 5:
        e["quantity"] = 0
    elif n == 6:
        e["unit_price"] = -1.0
    elif n == 7:
        e["line_total"] = -0.01
    elif n == 8:
        e["unit_price"], e["line_total"] = 0, 0
    elif n == 9:
        del e["event_id"]
    elif n == 10:
        e["order_id"] = None
    elif n == 11:
        e["event_time"] = "soon"
    elif n == 12:
        e["quantity"] = "2"
    elif n == 13:
        e["event_id"] = "abc"
    elif n == 14:
        e = _payload_obj(1)
    elif n == 15:
        e["order_id"] = 1
    elif n == 16:
        e["line_total"] = 99.99
    elif n == 17:
        e["event_time"] = "2026-01-01T12:01:00+02:00"
    elif n == 18:
        return b'{"event_id":'
    elif n == 19:
        return b"[1,2]"
    elif n == 20:
        return None
    return json.dumps(e).encode()


def _payload_obj(n: int) -> dict:
    return base_event(n)


# Expected outcome per record: (ingest filter passes, sales filter passes, reject reason).
EXPECTED = {
    1: (True, True, None),
    2: (True, True, None),
    3: (True, False, None),
    4: (True, False, None),
    5: (False, False, "check_failed"),
    6: (False, True, "check_failed"),
    7: (False, False, "check_failed"),
    8: (True, True, None),
    9: (False, False, "missing_field"),
    10: (True, True, "null_or_mistyped"),
    11: (True, True, "null_or_mistyped"),
    12: (False, False, "null_or_mistyped"),
    13: (True, True, "bad_uuid"),
    14: (True, True, None),
    15: (True, True, None),
    16: (True, True, None),
    17: (True, True, None),
    18: (False, False, "unparseable"),
    19: (False, False, "not_object"),
    20: (False, False, "unparseable"),
}


def edge_envelopes(spark: SparkSession) -> DataFrame:
    rows = [
        (str(n).encode(), _payload(n), "order-events", 0, n, BASE_TIME)
        for n in sorted(EXPECTED)
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)
