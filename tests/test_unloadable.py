"""Lines too large for the fact table: found in the feed, and stopped by the load before it writes."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

import receipt_oracle
from conftest import scale_dir
from tillroll.operators import joins
from tillroll.plans import jobs, quality
from tillroll.schemas import STAGING_RECEIPTS
from tillroll.sources.warehouse import Warehouse


def plain_misfits(folder):
    """The same lines from the plain rules, one at a time."""
    rows = lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    promotions = {(p["promotion_id"], p["sku_id"]): p for p in rows("promotions")}
    costs = {c["sku_id"]: c["cost_price"] for c in sorted(rows("sku_costs"), key=lambda c: c["updated_at"])}
    rates = {r["sku_id"]: r["compensation_percent"] for r in rows("sku_compensations")}
    cents = lambda x: x.quantize(Decimal("0.01"), ROUND_HALF_UP)
    found = []
    for r in rows("topic_records"):
        message = {"ingest_seq": r["offset"], "source_partition": r["partition"], "value": r["value"]}
        as_of = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        for seq, pos, receipt, _, time, sku, _, price, quantity, discount, promotion, partition in receipt_oracle.staged_rows(message, as_of=as_of):
            p = promotions.get((promotion, sku))
            active = p and p["start_date"] and p["end_date"] and p["start_date"] <= time <= p["end_date"]
            revenue = (price - (discount if discount is not None else (active and p["discount_value"]) or 0)) * quantity
            unit, rate = costs.get(sku), rates.get(sku)
            cost = None if unit is None else unit * quantity
            compensation = None if cost is None or rate is None else cost * rate / 100
            profit = None if compensation is None else revenue - cost + compensation
            margin = Decimal(0) if revenue == 0 else None if profit is None else profit / revenue
            measures = {"revenue": revenue, "cost": cost, "compensation": compensation, "profit": profit, "profit_margin": margin}
            large = [n for n, x in measures.items() if x is not None and abs(cents(x)) >= (1000 if n == "profit_margin" else 10**8)]
            if large:
                found.append((partition, seq, pos, receipt, sku, large, revenue, None if margin is None else round(float(margin), 6)))
    return sorted(found, key=lambda f: f[:3])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_equals_plain_rules(spark, scale):
    got = [(*r[:7], r[7] if r[7] is None else round(r[7], 6)) for r in quality.unloadable_lines(spark, scale_dir(scale)).collect()]
    assert sorted(got, key=lambda f: f[:3]) == plain_misfits(scale_dir(scale))


def line(receipt, quantity):
    at = dt.datetime(2025, 7, 31, 12)
    return (receipt, "S1", at, "A", "Alpha", Decimal("50.00"), quantity, None, None, 1, 1, 0, 0)


def test_a_load_stops_before_it_writes(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh")).create()
    wh.append_staging(spark.createDataFrame([line("fits", 1), line("large", 2_500_000)], STAGING_RECEIPTS), "one")
    with pytest.raises(jobs.UnloadableLinesError, match="revenue of large, A"):
        jobs.load_warehouse(wh)
    assert [wh.table(name).count() for name in ("fact_sales", "dim_sku", "dim_store", "staging_receipts")] == [0, 0, 0, 2]


def test_history_is_narrowed_by_key_hashes(spark):
    lines = spark.range(100).selectExpr("concat('r', id) as receipt_id", "'s' as sku_id")
    history = spark.range(0, 5000, 7).selectExpr("concat('r', id) as receipt_id", "'s' as sku_id", "id as other")
    key = ("receipt_id", "sku_id")
    left = lambda budget: joins.match_history(lines, history, key, budget_bytes=budget)
    plan = left(3000)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi, (_key_hash" in plan and "_key_hash" not in left(100_000)._jdf.queryExecution().optimizedPlan().toString()
    want = sorted(f"r{i}" for i in range(100) if i % 7)
    assert all(sorted(r.receipt_id for r in left(budget).collect()) == want for budget in (1, 3000, 100_000))
