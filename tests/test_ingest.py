"""Receipt validation and flattening, against hand-made cases and a Python statement of the rules."""

from __future__ import annotations

import collections
import copy
import datetime as dt
import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import receipt_oracle as oracle
from conftest import scale_dir
from tillroll.operators import ingest
from tillroll.operators.ingest import IngestSettings
from tillroll.schemas import RECEIPT_MESSAGES
from tillroll.sources.tables import TableSource

# A valid receipt message, made up for the tests; each case changes one field.
BASE = {
    "receipt_id": "rc1",
    "store_id": "st1",
    "datetime": "2025-07-31T12:00:00",
    "items": [{"sku_id": "A", "brand": "Alpha", "price": 80.0, "quantity": 2, "discount": 10.0}],
}
ABSENT = object()


def _with(field, value, item=False):
    msg = copy.deepcopy(BASE)
    target = msg["items"][0] if item else msg
    if value is ABSENT:
        del target[field]
    else:
        target[field] = value
    return json.dumps(msg).encode()


HEADER_CASES = [
    ("receipt_id", ABSENT, "missing_field"),
    ("receipt_id", None, "missing_field"),
    ("store_id", ABSENT, "missing_field"),
    ("store_id", None, "missing_field"),
    ("datetime", ABSENT, "missing_field"),
    ("datetime", None, "missing_field"),
    ("items", ABSENT, "missing_field"),
    ("items", None, "missing_field"),
    ("items", 5, "missing_field"),
    ("items", [], "empty_items"),
    ("items", [None], "bad_item"),
    ("items", [7], "bad_item"),
    ("datetime", "2025-07-31T18:00:00", "ok"),
    ("datetime", "2025-07-24T18:00:00", "ok"),
    ("datetime", "2025-07-31", "ok"),
    ("datetime", "2025-07-31 12:45", "ok"),
    ("datetime", "2025-07-31T18:00:00.000001", "future"),
    ("datetime", "2025-07-24T17:59:59", "stale"),
    ("datetime", "not-a-date", "bad_datetime"),
    ("datetime", "2025-02-30", "bad_datetime"),
    ("datetime", "2025-7-31", "bad_datetime"),
    ("datetime", "0000-01-01", "bad_datetime"),
    ("datetime", 20250731, "bad_datetime"),
    ("datetime", "2025-07-31T12:00:00Z", "bad_datetime"),
    ("datetime", "2025-07-31T12:00:00+03:00", "bad_datetime"),
]

ITEM_CASES = [
    ("sku_id", ABSENT, "bad_item"),
    ("sku_id", None, "bad_item"),
    ("sku_id", "", "bad_item"),
    ("sku_id", 0, "bad_item"),
    ("sku_id", False, "bad_item"),
    ("sku_id", "0", "ok"),
    ("sku_id", " ", "ok"),
    ("sku_id", 42, "ok"),
    ("brand", ABSENT, "bad_item"),
    ("brand", None, "bad_item"),
    ("price", ABSENT, "bad_item"),
    ("price", 0, "bad_item"),
    ("price", -1, "bad_item"),
    ("price", "80", "bad_item"),
    ("price", True, "bad_item"),
    ("price", 100000000, "overflow"),
    ("quantity", ABSENT, "bad_item"),
    ("quantity", 0, "bad_item"),
    ("quantity", -1, "bad_item"),
    ("quantity", 2.7, "ok"),
    ("quantity", 0.5, "ok"),
    ("quantity", 3000000000, "overflow"),
    ("discount", ABSENT, "ok"),
    ("discount", 0, "ok"),
    ("discount", 80.0, "ok"),
    ("discount", -0.01, "bad_item"),
    ("discount", 80.01, "bad_item"),
    ("discount", None, "bad_item"),
]

# Whole payloads that are not one JSON object, made up for the tests.
MALFORMED = [
    b'{"receipt_id": "rc1", "store_id": "st1"',
    b"[1, 2]",
    b'{"receipt_id": "rc1\xff\xfe"}',
    None,
    b'{"receipt_id": "rc1", "store_id": NaN}',
    b'{"receipt_id": "rc1", "receipt_id": "rc2"}',
    b'{"receipt_id": "rc1"} {"receipt_id": "rc2"}',
    b'{"receipt_id": "rc1"}, 5]',
]


def _messages(spark, payloads):
    rows = [
        (i + 1, 0, None, dt.datetime(2025, 7, 31, 17, 0, tzinfo=dt.timezone.utc), p)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, RECEIPT_MESSAGES)


def _verdicts(spark, payloads, settings=IngestSettings()):
    judged = ingest.judge(_messages(spark, payloads), settings)
    return [r.verdict for r in judged.orderBy("ingest_seq").select("verdict").collect()]


def test_header_and_item_cases(spark):
    cases = [(_with(f, v), want) for f, v, want in HEADER_CASES]
    cases += [(_with(f, v, item=True), want) for f, v, want in ITEM_CASES]
    got = _verdicts(spark, [p for p, _ in cases])
    wrong = [(p, g, w) for (p, w), g in zip(cases, got) if g != w]
    assert not wrong, wrong


def test_malformed_payloads(spark):
    assert _verdicts(spark, MALFORMED) == ["malformed"] * len(MALFORMED)


def test_second_item_with_zero_price(spark):
    msg = copy.deepcopy(BASE)
    msg["items"].append({"sku_id": "B", "brand": "Beta", "price": 0, "quantity": 1})
    payload = json.dumps(msg).encode()
    reject = IngestSettings()
    drop = IngestSettings(on_bad_item="drop_item")
    judged_reject = ingest.judge(_messages(spark, [payload]), reject)
    judged_drop = ingest.judge(_messages(spark, [payload]), drop)
    assert ingest.staged_lines(judged_reject, reject).count() == 0
    lines = ingest.staged_lines(judged_drop, drop).collect()
    assert [(r.sku_id, r.item_pos) for r in lines] == [("A", 0)]


def test_staged_values(spark):
    msg = copy.deepcopy(BASE)
    msg["items"] = [
        {"sku_id": 42, "brand": "Alpha ", "price": 2.675, "quantity": 2.7},
        {"sku_id": "B", "brand": "Beta", "price": 10, "quantity": 1, "discount": 0.125, "promotion_id": "P"},
    ]
    payload = json.dumps(msg).encode()
    for mode, missing in (("null", None), ("zero", Decimal("0.00"))):
        settings = IngestSettings(missing_discount=mode)
        rows = ingest.staged_lines(ingest.judge(_messages(spark, [payload]), settings), settings)
        got = sorted(tuple(r) for r in rows.collect())
        assert got[0][5:11] == ("42", "Alpha ", Decimal("2.68"), 2, missing, None)
        assert got[1][5:11] == ("B", "Beta", Decimal("10.00"), 1, Decimal("0.13"), "P")


def test_numbered_names_stay_as_sent(spark):
    item = b'"price": 1, "quantity": 1, "note": "\\"sku_id\\": 7.0"'
    payload = (
        b'{"receipt_id": 42.0, "store_id":1e3, "datetime": "2025-07-31", "items": '
        b'[{"sku_id" : 1.50, "brand": -2E+1, "promotion_id": 7, ' + item + b'}, {"sku_id": "1.50", "brand": true, ' + item + b"}]}"
    )
    judged = ingest.judge(_messages(spark, [payload]))
    rows = sorted(map(tuple, ingest.staged_lines(judged).select("item_pos", "receipt_id", "store_id", "sku_id", "brand", "promotion_id").collect()))
    assert rows == [(0, "42.0", "1e3", "1.50", "-2E+1", "7"), (1, "42.0", "1e3", "1.50", "true", None)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("drop", [False, True])
def test_matches_python_rules(spark, scale, drop):
    folder = scale_dir(scale)
    messages = pq.read_table(f"{folder}/receipt_messages.parquet").to_pylist()
    settings = IngestSettings(on_bad_item="drop_item" if drop else "reject_receipt")
    judged = ingest.judge(TableSource(spark, folder).table("receipt_messages"), settings)
    got = {r.ingest_seq: (r.verdict, r.receipt_id) for r in judged.select("ingest_seq", "verdict", "receipt_id").collect()}
    want = {}
    for m in messages:
        v, rid, _ = oracle.verdict(m["value"], drop)
        want[m["ingest_seq"]] = (v, rid)
    assert got == want
    lines = sorted(tuple(r) for r in ingest.staged_lines(judged, settings).collect())
    expected = sorted(r for m in messages for r in oracle.staged_rows(m, drop))
    assert lines == expected


def test_small_batches_are_spread_and_large_ones_left_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    one = _messages(spark, [_with("receipt_id", "rc1")] * 10).coalesce(1)
    assert ingest.spread_for_parsing(one).rdd.getNumPartitions() == cores
    many = _messages(spark, [_with("receipt_id", "rc1")] * 10).repartition(cores * 2)
    assert ingest.spread_for_parsing(many).rdd.getNumPartitions() == cores * 2


def test_typed_receipts_are_judged_like_any_other(spark, odd_dir, monkeypatch):
    """Receipts of usual types take a faster way, which must not change a verdict or a value."""
    # Receipts made up for the test; the items of each replace those of a valid one.
    usual = ['{"sku_id": "A", "brand": "B", "price": 2.345, "quantity": 2.7, "discount": 2.345}']
    items = usual + [
        '{"sku_id": "A", "brand": null, "price": 1, "quantity": 1}',
        '{"sku_id": "", "brand": "B", "price": 1, "quantity": 1}',
        '{"sku_id": "A", "brand": "", "price": 9999999.995, "quantity": 1, "promotion_id": null}',
        '{"sku_id": "A", "brand": "B", "price": 99999999.995, "quantity": 1}',
        '{"sku_id": "A", "brand": "B", "price": 1, "quantity": 0}',
        '{"sku_id": "A", "brand": "B", "price": 1, "quantity": 1, "discount": 1.01}',
        '{"sku_id": "A", "brand": "B", "price": 1, "quantity": 1, "discount": null}',
        '{"sku_id": "A", "brand": "B", "pr\\u0069ce": "1", "quantity": 1}',
        '{"sku_id": "A", "brand": "say \\"price\\": x", "price": 1, "quantity": 1}',
        '{"sku_id": 4.0, "brand": "B", "price": 1e0, "quantity": 1}',
        '{"sku_id": "A", "sku_id": "B", "brand": "B", "price": 1, "quantity": 1}',
        "{}", "null", "7", '{"sku_id": "A", "brand": "B", "price": 1, "quantity": 1}, null', "[]", "",
    ]
    head = '"receipt_id": "r", "store_id": "s", "datetime": "2025-07-31"'
    texts = [f'{{{head}, "items": [{item}]}}' for item in items]
    texts += [f'[{texts[0]}]', texts[0] + "{}", f' {texts[0]}\n', f'{{{head}, "items": {{}}}}', f"{{{head}}}", texts[0].replace('"r"', "null")]
    rows = [(i, 0, None, None, text.encode()) for i, text in enumerate(texts)]
    made_up = spark.createDataFrame(rows, RECEIPT_MESSAGES)
    assert ingest._read_messages(made_up).where("_usual is not null").count() >= len(usual) + 5
    messages = made_up.union(TableSource(spark, odd_dir).table("receipt_messages").select(*made_up.columns))

    def judged():
        found = []
        for settings in (IngestSettings(), IngestSettings(on_bad_item="drop_item")):
            found += ingest.judge(messages, settings).drop("value", "broker_ts").collect()
        return sorted(map(repr, found))

    fast = judged()
    monkeypatch.setattr(ingest.rj, "has_usual_types", lambda text: F.lit(False))
    assert fast == judged()


def test_small_and_large_ratios_round_alike(spark):
    from tillroll.functions import money

    pairs = [("0.005", "1"), ("-0.005", "1"), ("1", "3"), ("-2", "3"), ("9999999999.99", "0.01"), ("1", "0"), (None, "1"), ("0.125", "-1")]
    rows = spark.createDataFrame(pairs, "n string, d string").select(*[F.col(c).cast("decimal(22,6)").alias(c) for c in "nd"])
    both = rows.select(money.ratio_half_away(F.col("n"), F.col("d")), money._wide_ratio(F.col("n"), F.col("d"), 2)).collect()
    assert all(small == wide for small, wide in both)
    assert both[0][0] == Decimal("0.01") and both[1][0] == Decimal("-0.01")
