"""Merging small fact files: rows stay the same, whatever breaks off or arrives meanwhile."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.plans import jobs
from tillroll.schemas import FACT_SALES
from tillroll.sources.warehouse import FACTS, REPLACED, Warehouse


def fact(receipt, day):
    one = Decimal("1.00")
    return (receipt, "S1", dt.date(2025, 7, day), "sku", "Alpha", 1, one, one, None, None, one, None, None, None, None)


@pytest.fixture()
def wh(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    for load in range(3):
        rows = [fact(f"{load}-{i}", day) for day in (1, 2) for i in range(50)] + ([fact("alone", 3)] if load == 0 else [])
        warehouse.append(FACTS, spark.createDataFrame(rows, FACT_SALES))
    return warehouse


def facts(wh):
    return sorted(map(str, wh.table(FACTS).collect()))


def files(report):
    return {r.date_id.day: (r.facts, r.revenue, r.files) for r in report.collect()}


def test_merges_only_days_with_small_files(spark, wh, tmp_path):
    before = facts(wh)
    assert files(jobs.compact_facts(wh)) == {1: (150, 150, 1), 2: (150, 150, 1), 3: (1, 1, 1)}
    rewritten = lambda: sorted(p.name for p in (tmp_path / "wh" / "rewritten_facts").glob("attempt=*/date_id=*"))
    assert facts(wh) == before and rewritten() == ["date_id=2025-07-01", "date_id=2025-07-02"]
    jobs.compact_facts(wh)
    assert rewritten() == ["date_id=2025-07-01", "date_id=2025-07-02"]
    wh.append(FACTS, spark.createDataFrame([fact("late", 2)], FACT_SALES))
    assert files(jobs.compact_facts(wh))[2] == (151, 151, 1) and len(facts(wh)) == len(before) + 1


def test_a_size_limit_leaves_several_files(wh):
    before, size = facts(wh), wh.fact_files().first().bytes
    assert 1 <= files(jobs.compact_facts(wh, file_bytes=size * 2))[1][2] <= 2 and facts(wh) == before


def test_a_crash_before_the_commit_leaves_the_old_files(wh, monkeypatch):
    before, append = facts(wh), wh.append
    with monkeypatch.context() as patch:
        patch.setattr(wh, "append", lambda name, rows: 1 / 0 if name == REPLACED else append(name, rows))
        with pytest.raises(ZeroDivisionError):
            jobs.compact_facts(wh)
    assert facts(wh) == before and files(jobs.compact_facts(wh))[1] == (150, 150, 1) and facts(wh) == before
