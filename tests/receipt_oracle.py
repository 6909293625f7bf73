"""A plain-Python statement of the receipt rules, used to check the Spark ingest.

It judges one message at a time with the standard library, independently of
the Spark expressions: ``json`` with hooks that reject repeated keys and
NaN/Infinity, ``Decimal`` for exact numbers, and a regular expression plus
``datetime`` for sale times.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

AS_OF = dt.datetime(2025, 7, 31, 18, 0, 0)
FORM = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?")
ABSENT = object()
LIMIT = Decimal(10) ** 8


class Number(Decimal):
    """A JSON number that remembers how it was written."""

    def __new__(cls, written: str):
        number = super().__new__(cls, written)
        number.written = written
        return number


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _no_constants(name):
    raise ValueError(name)


def parse(value: bytes | None):
    if value is None:
        return None
    try:
        text = value.decode("utf-8")
        obj = json.loads(text, object_pairs_hook=_no_repeats, parse_constant=_no_constants, parse_float=Number, parse_int=Number)
    except (UnicodeDecodeError, ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def is_number(x) -> bool:
    return isinstance(x, Number)


def text(x):
    if x is ABSENT or x is None:
        return None
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, str):
        return x
    if is_number(x):
        return x.written
    return json.dumps(x)


def sale_time(x):
    if not isinstance(x, str) or not FORM.fullmatch(x):
        return None
    try:
        return dt.datetime.fromisoformat(x.replace(" ", "T")) if len(x) > 10 else dt.datetime.fromisoformat(x + "T00:00:00")
    except ValueError:  # no such day or time, the year 0000 included
        return None


def item_problem(item):
    if not isinstance(item, dict):
        return "not_object"
    sku = item.get("sku_id", ABSENT)
    if sku is ABSENT or sku is None or sku is False or sku == "" or (is_number(sku) and sku == 0):
        return "bad_sku"
    if item.get("brand", ABSENT) in (ABSENT, None):
        return "no_brand"
    price = item.get("price", ABSENT)
    if not is_number(price) or price <= 0:
        return "bad_price"
    quantity = item.get("quantity", ABSENT)
    if not is_number(quantity) or quantity <= 0:
        return "bad_quantity"
    if "discount" in item:
        d = item["discount"]
        if d is None or not is_number(d) or d < 0 or d > price:
            return "bad_discount"
    return None


def cents(x):
    return Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def overflows(item) -> bool:
    if cents(item["price"]) >= LIMIT or int(item["quantity"]) > 2**31 - 1:
        return True
    return "discount" in item and cents(item["discount"]) >= LIMIT


def verdict(value, drop_item: bool = False, as_of: dt.datetime = AS_OF):
    """(verdict, receipt_id, kept item positions) for one message."""
    obj = parse(value)
    if obj is None:
        return "malformed", None, []
    rid = text(obj.get("receipt_id", ABSENT))
    for k in ("receipt_id", "store_id", "datetime"):
        if obj.get(k, ABSENT) in (ABSENT, None):
            return "missing_field", rid, []
    items = obj.get("items", ABSENT)
    if not isinstance(items, list):
        return "missing_field", rid, []
    t = sale_time(obj["datetime"])
    if t is None:
        return "bad_datetime", rid, []
    if t > as_of:
        return "future", rid, []
    if t < as_of - dt.timedelta(days=7):
        return "stale", rid, []
    if not items:
        return "empty_items", rid, []
    if drop_item:
        kept = [i for i, it in enumerate(items) if item_problem(it) is None and not overflows(it)]
        return ("ok", rid, kept) if kept else ("bad_item", rid, [])
    if any(item_problem(it) is not None for it in items):
        return "bad_item", rid, []
    if any(overflows(it) for it in items):
        return "overflow", rid, []
    return "ok", rid, list(range(len(items)))


def staged_rows(message: dict, drop_item: bool = False, zero_discount: bool = False, as_of: dt.datetime = AS_OF) -> list[tuple]:
    """The staging rows of one message as tuples in the staged-line column order."""
    v, rid, kept = verdict(message["value"], drop_item, as_of)
    if v != "ok":
        return []
    obj = parse(message["value"])
    rows = []
    for pos in kept:
        it = obj["items"][pos]
        d = cents(it["discount"]) if "discount" in it else (Decimal("0.00") if zero_discount else None)
        rows.append(
            (
                message["ingest_seq"],
                pos,
                rid,
                text(obj["store_id"]),
                sale_time(obj["datetime"]),
                text(it["sku_id"]),
                text(it["brand"]),
                cents(it["price"]),
                int(Decimal(it["quantity"])),
                d,
                text(it.get("promotion_id", ABSENT)),
                message["source_partition"],
            )
        )
    return rows
