"""Straightforward Python versions of the event rules, for checking the Spark jobs.

They process rows one at a time on the test process and are only fit for small
inputs; the Spark jobs must agree with them row for row.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

FIELDS = ["event_id", "order_id", "customer_id", "product_id", "quantity", "unit_price",
          "line_total", "status", "city", "event_time"]
REQUIRED = [f for f in FIELDS if f != "city"]
UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
INT_RANGES = {
    "order_id": 2**63,
    "customer_id": 2**63,
    "product_id": 2**63,
    "quantity": 2**31,
}
DECIMAL_DIGITS = {"unit_price": 10, "line_total": 12}


def _reject_constant(text):
    raise ValueError(f"not JSON: {text}")


def parse_json(text: str):
    """Strict JSON; raises on anything invalid."""
    return json.loads(text, parse_float=Decimal, parse_constant=_reject_constant)


def _integer(v, bound):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -bound <= v < bound else None


def _decimal(v, int_digits):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
    elif isinstance(v, str):
        try:
            d = Decimal(v.strip()) if v.strip() == v else None
        except InvalidOperation:
            return None
        if d is None or not d.is_finite():
            return None
    else:
        return None
    d = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if abs(d) >= Decimal(10) ** int_digits:
        return None
    return d + Decimal("0.00")


def _timestamp(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return datetime.fromtimestamp(v, tz=timezone.utc).replace(tzinfo=None)
    if not isinstance(v, str) or not v:
        return None
    try:
        t = datetime.fromisoformat(v)
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(timezone.utc).replace(tzinfo=None)
    return t


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def decode_value(value: bytes | None) -> dict:
    """The ten fields of one payload, each None when absent, null or mistyped."""
    empty = dict.fromkeys(FIELDS)
    if value is None:
        return empty
    try:
        obj = parse_json(value.decode("utf-8", errors="replace"))
    except ValueError:
        return empty
    if not isinstance(obj, dict):
        return empty
    out = {}
    for f in FIELDS:
        v = obj.get(f)
        if f in INT_RANGES:
            out[f] = _integer(v, INT_RANGES[f])
        elif f in DECIMAL_DIGITS:
            out[f] = _decimal(v, DECIMAL_DIGITS[f])
        elif f == "event_time":
            out[f] = _timestamp(v)
        else:
            out[f] = _text(v)
    return out


def reject_reason(value: bytes | None) -> str | None:
    """First reason raw ingest cannot store this payload, None when it can."""
    if value is None or len(value) == 0:
        return "unparseable"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "unparseable"
    try:
        obj = parse_json(text)
    except ValueError:
        return "unparseable"
    if not isinstance(obj, dict):
        return "not_object"
    if any(f not in obj for f in REQUIRED):
        return "missing_field"
    fields = decode_value(value)
    if any(fields[f] is None for f in REQUIRED):
        return "null_or_mistyped"
    if not UUID.fullmatch(fields["event_id"]):
        return "bad_uuid"
    if fields["quantity"] <= 0 or fields["unit_price"] < 0 or fields["line_total"] < 0:
        return "check_failed"
    return None


def first_wins(rows: list[dict], stored_ids: set[str], stored_positions: set[tuple]) -> list[dict]:
    """Insert rows one at a time in arrival order, skipping any whose event id
    (case-insensitive) or position is already taken."""
    ids = set(stored_ids)
    positions = set(stored_positions)
    added = []
    order = sorted(rows, key=lambda r: (r["kafka_timestamp"], r["kafka_topic"],
                                        r["kafka_partition"], r["kafka_offset"]))
    for r in order:
        eid = r["event_id"].lower()
        pos = (r["kafka_topic"], r["kafka_partition"], r["kafka_offset"])
        if eid in ids or pos in positions:
            continue
        ids.add(eid)
        positions.add(pos)
        added.append({**r, "event_id": eid})
    return added
