"""A small worked example of the load: promotions, costs, rates, rounding and the dashboard.

All rows are made up for the test. Each line exercises one rule; the
expected measures were worked out by hand with exact decimal arithmetic.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tillroll.operators import dashboard, enrich
from tillroll.schemas import FACT_SALES, PROMOTIONS, SKU_COMPENSATIONS, SKU_COSTS, STAGING_RECEIPTS

RUN = dt.date(2025, 7, 31)


def ts(s):
    return dt.datetime.fromisoformat(s)


# receipt, store, time, sku, brand, price, qty, discount, promotion, batch, seq, partition, pos
LINES = [
    ("rc1", "st1", "2025-07-31 12:00:00", "A", "Alpha", "80.00", 2, "10.00", "promo1", 1, 1, 0, 0),
    ("rc1", "st1", "2025-07-31 12:00:00", "B", "Beta", "110.00", 1, "0.00", None, 1, 1, 0, 1),
    ("rc2", "st1", "2025-07-31 13:00:00", "A", "Alpha", "80.00", 1, None, "promo1", 1, 2, 0, 0),
    ("rc3", "st2", "2025-07-31 13:00:01", "A", "Alpha", "80.00", 1, None, "promo1", 1, 3, 0, 0),
    ("rc3", "st2", "2025-07-31 13:00:01", "C", "Alpha", "50.00", 3, "0.00", None, 1, 3, 0, 1),
    ("rc4", "st2", "2025-07-31 14:00:00", "C", "Alpha", "50.00", 1, "50.00", None, 1, 4, 0, 0),
    ("rc5", "st2", "2025-07-31 15:00:00", "D", "Gamma", "5.00", 1, "0.00", "promo2", 1, 5, 0, 0),
    ("rc6", "st2", "2025-07-31 16:00:00", "D", "Gamma", "20.00", 1, None, "promo2", 1, 6, 0, 0),
    ("rc7", "st3", "2025-07-30 23:59:59", "A", "Alpha", "80.00", 1, "0.00", None, 1, 7, 0, 0),
    # A later copy of (rc1, A) at another price: the first arrival wins.
    ("rc1", "st1", "2025-07-31 12:00:00", "A", "Alpha", "99.00", 5, None, None, 2, 9, 0, 0),
]

COSTS = [("A", "38.00", "2025-07-01"), ("A", "40.00", "2025-08-01"), ("B", "70.00", "2025-07-01"), ("D", "10.10", "2025-07-01")]
RATES = [("A", "5.00"), ("C", "10.00"), ("D", "5.00")]
PROMOS = [
    ("promo1", "A", "15.00", "2025-07-31 00:00:00", "2025-07-31 13:00:00"),
    ("promo2", "D", "25.00", "2025-07-01 00:00:00", "2025-08-31 00:00:00"),
    ("promo3", "D", "1.00", "2025-08-31 00:00:00", "2025-07-01 00:00:00"),
]

EXPECTED = {
    ("rc1", "A"): ("10.00", "140.00", "80.00", "4.00", "64.00", "0.46"),
    ("rc1", "B"): ("0.00", "110.00", "70.00", None, None, None),
    ("rc2", "A"): ("15.00", "65.00", "40.00", "2.00", "27.00", "0.42"),
    ("rc3", "A"): ("0.00", "80.00", "40.00", "2.00", "42.00", "0.53"),
    ("rc3", "C"): ("0.00", "150.00", None, None, None, None),
    ("rc4", "C"): ("50.00", "0.00", None, None, None, "0.00"),
    ("rc5", "D"): ("0.00", "5.00", "10.10", "0.51", "-4.60", "-0.92"),
    ("rc6", "D"): ("25.00", "-5.00", "10.10", "0.51", "-14.60", "2.92"),
}


def _dec(x):
    return None if x is None else D(x)


@pytest.fixture(scope="module")
def tables(spark):
    lines = spark.createDataFrame(
        [
            (r, s, ts(t), k, b, D(p), q, _dec(d), pr, bt, sq, sp, ps)
            for r, s, t, k, b, p, q, d, pr, bt, sq, sp, ps in LINES
        ],
        STAGING_RECEIPTS,
    )
    costs = spark.createDataFrame([(k, D(c), ts(u + " 00:00:00")) for k, c, u in COSTS], SKU_COSTS)
    rates = spark.createDataFrame([(k, D(r)) for k, r in RATES], SKU_COMPENSATIONS)
    promos = spark.createDataFrame([(p, k, D(v), ts(s), ts(e)) for p, k, v, s, e in PROMOS], PROMOTIONS)
    facts = spark.createDataFrame([], FACT_SALES)
    return lines, promos, costs, rates, facts


def test_fact_measures(tables):
    lines, promos, costs, rates, facts = tables
    rows = enrich.enrich_sales(lines, promos, costs, rates, facts, RUN).collect()
    got = {
        (r.receipt_id, r.sku_id): tuple(
            None if v is None else str(v) for v in (r.discount, r.revenue, r.cost, r.compensation, r.profit, r.profit_margin)
        )
        for r in rows
    }
    assert got == EXPECTED
    assert {r.date_id for r in rows} == {RUN}
    first = next(r for r in rows if (r.receipt_id, r.sku_id) == ("rc1", "A"))
    assert (first.price, first.quantity, first.cost_price) == (D("80.00"), 2, D("40.00"))


def test_loaded_keys_are_skipped(tables):
    lines, promos, costs, rates, facts = tables
    first = enrich.enrich_sales(lines, promos, costs, rates, facts, RUN)
    again = enrich.enrich_sales(lines, promos, costs, rates, first, RUN)
    assert again.count() == 0


def test_dashboard(tables):
    lines, promos, costs, rates, facts = tables
    fact_rows = enrich.enrich_sales(lines, promos, costs, rates, facts, RUN)
    got = {
        r.brand: tuple(None if v is None else str(v) for v in list(r)[1:])
        for r in dashboard.dashboard_from_facts(fact_rows).collect()
    }
    assert got == {
        "Alpha": ("435.00", "85.00", "160.00", "8.00", "133.00", "0.31"),
        "Beta": ("110.00", "0.00", "70.00", None, None, None),
        "Gamma": ("0.00", "25.00", "20.20", "1.02", "-19.20", "0.00"),
    }


def test_upsert_replaces_matched_brands_only(spark, tables):
    lines, promos, costs, rates, facts = tables
    fresh = dashboard.dashboard_from_facts(enrich.enrich_sales(lines, promos, costs, rates, facts, RUN))
    current = spark.createDataFrame(
        [("Alpha", D("1.00"), D("1.00"), D("1.00"), D("1.00"), D("1.00"), D("1.00")),
         ("Delta", D("9.00"), D("0.00"), None, None, None, None)],
        fresh.schema,
    )
    merged = {r.brand: r.total_sales for r in dashboard.upsert_dashboard(current, fresh).collect()}
    assert merged == {"Alpha": D("435.00"), "Beta": D("110.00"), "Gamma": D("0.00"), "Delta": D("9.00")}


def test_brand_sales_add_up_to_fact_revenue(spark, small_dir):
    from tillroll.plans import loading

    dash = loading.brand_sales_today(spark, small_dir).agg({"total_sales": "sum"}).first()[0]
    facts = loading.enrich_sales(spark, small_dir).agg({"revenue": "sum"}).first()[0]
    assert dash == facts


def test_new_sku_under_two_brands_takes_the_first_arrival(spark, tables):
    from tillroll.operators import dimensions
    from tillroll.schemas import DIM_SKU

    lines, promos, costs, rates, facts = tables
    extra = spark.createDataFrame(
        [
            ("rc8", "st1", ts("2025-07-31 10:00:00"), "N", "New Brand", D("9.00"), 1, None, None, 3, 20, 0, 0),
            ("rc9", "st1", ts("2025-07-31 09:00:00"), "N", "new brand ", D("9.00"), 1, None, None, 4, 21, 0, 0),
        ],
        lines.schema,
    )
    staged = lines.unionByName(extra)
    dim = spark.createDataFrame([("A", "Alpha"), ("B", "Beta")], DIM_SKU)
    members = {r.sku_id: r.brand for r in dimensions.new_sku_members(staged, dim).collect()}
    assert members == {"C": "Alpha", "D": "Gamma", "N": "New Brand"}
    rows = enrich.enrich_sales(staged, promos, costs, rates, facts, RUN).where("sku_id = 'N'").collect()
    assert sorted(r.brand for r in rows) == ["New Brand", "new brand "]
