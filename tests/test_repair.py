"""Late cost prices and rates: which facts change, how they are stored, and what a crash leaves."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.plans import jobs
from tillroll.schemas import FACT_SALES, SUPPLIER_PRICES
from tillroll.sources.warehouse import FACTS, REPLACED, Warehouse

D = Decimal


def fact(receipt, day, sku, price=None, rate=None, revenue="10.00", **measures):
    names = ("cost", "compensation", "profit", "profit_margin")
    return (receipt, "S1", dt.date(2025, 7, day), sku, "Alpha", 3, D("4.00"), D("0.67"), price, rate, D(revenue), *[measures.get(n) for n in names])


@pytest.fixture()
def wh(spark, tmp_path):
    rows = [
        fact("a", 1, "both"), fact("b", 1, "known", D("1.00"), D("5.00"), profit=D("9.99")),
        fact("c", 2, "cost"), fact("d", 2, "both", revenue="0.00"), fact("e", 3, "none"), fact("f", 3, "both "),
        fact("g", 4, "rate", D("2.00"), cost=D("6.00")), fact("h", 4, "huge", revenue="0.01"),
    ]
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    warehouse.append(FACTS, spark.createDataFrame(rows, FACT_SALES))
    return warehouse


@pytest.fixture()
def deliveries(spark):
    rows = [
        ("both", D("2.50"), D("10.00")), ("known", D("7.00"), D("7.00")), ("cost", D("1.00"), None), ("none", None, None),
        ("rate", D("9.00"), D("50.00")), ("huge", D("99.00"), D("0.00")),
    ]
    return spark.createDataFrame(rows, SUPPLIER_PRICES)


def facts(wh):
    return {r.receipt_id: tuple(r) for r in wh.table(FACTS).collect()}


def test_fills_only_what_was_missing(wh, deliveries):
    before = facts(wh)
    changed = {r.receipt_id: tuple(r) for r in jobs.repair_unknown_profit(wh, deliveries).collect()}
    measures = {key: row[8:10] + row[11:] for key, row in changed.items()}
    assert measures == {
        "a": (D("2.50"), D("10.00"), D("7.50"), D("0.75"), D("3.25"), D("0.33")),
        "c": (D("1.00"), None, D("3.00"), None, None, None),
        "d": (D("2.50"), D("10.00"), D("7.50"), D("0.75"), D("-6.75"), D("0.00")),
        "g": (D("2.00"), D("50.00"), D("6.00"), D("3.00"), D("7.00"), D("0.70")),
        "h": (D("99.00"), D("0.00"), D("297.00"), D("0.00"), D("-296.99"), None),
    }
    assert facts(wh) == before | changed
    assert wh.table(FACTS).count() == len(before)


def test_second_run_changes_nothing_and_later_facts_stay(spark, wh, deliveries):
    jobs.repair_unknown_profit(wh, deliveries)
    wh.append(FACTS, spark.createDataFrame([fact("z", 1, "cost")], FACT_SALES))
    assert [r.receipt_id for r in jobs.repair_unknown_profit(wh, deliveries).collect()] == ["z"]
    stored = facts(wh)
    assert jobs.repair_unknown_profit(wh, deliveries).count() == 0
    assert facts(wh) == stored and len(stored) == wh.table(FACTS).count() == 9


def test_rewrites_only_days_with_changed_facts(wh, deliveries, tmp_path):
    jobs.repair_unknown_profit(wh, deliveries)
    days = {path.name for path in (tmp_path / "wh" / "rewritten_facts").glob("attempt=*/date_id=*")}
    assert days == {"date_id=2025-07-01", "date_id=2025-07-02", "date_id=2025-07-04"}


def test_a_crash_before_the_commit_leaves_the_old_facts(wh, deliveries, monkeypatch):
    before, append = facts(wh), wh.append
    with monkeypatch.context() as patch:
        patch.setattr(wh, "append", lambda name, rows: 1 / 0 if name == REPLACED else append(name, rows))
        with pytest.raises(ZeroDivisionError):
            jobs.repair_unknown_profit(wh, deliveries)
    assert facts(wh) == before
    jobs.repair_unknown_profit(wh, deliveries)
    assert facts(wh) != before and wh.table(FACTS).count() == len(before)
