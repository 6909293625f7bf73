"""Purchasing reports on small made-up tables and against later sales."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from conftest import scale_dir, sql_rows
from tillroll.operators import purchasing
from tillroll.plans import purchasing as queries

FIRST = dt.date(2025, 7, 24)


def revenues(spark, *amounts):
    return spark.createDataFrame([(f"s{i}", Decimal(a)) for i, a in enumerate(amounts)], "sku_id string, revenue decimal(10,2)")


@pytest.mark.parametrize(
    "amounts, classes",
    [(["80", "15", "4", "1"], "ABCC"), (["79.99", "15.01", "5"], "AAC"), (["50", "50", "0", "-1"], "AACC"), (["1", "-1"], "CC"), ([], "")],
)
def test_the_sku_that_crosses_a_limit_keeps_the_better_class(spark, amounts, classes):
    rows = sorted(purchasing.sku_abc_classes(revenues(spark, *amounts)).collect(), key=lambda r: r.position)
    assert "".join(r["class"] for r in rows) == classes and [r.position for r in rows] == list(range(1, len(amounts) + 1))


def sales(spark, rows):
    return spark.createDataFrame(rows, "sku_id string, date_id date, quantity int")


def test_forecast_follows_weekdays_and_skips_unloaded_days(spark):
    day = lambda i: FIRST - dt.timedelta(i)
    busy = lambda d: 3 if d.weekday() == 5 else 1
    loaded = [day(i) for i in range(1, 22) if i not in (3, 4, 11)]
    rows = [(sku, d, n * busy(d)) for d in loaded for sku, n in (("a", 10), ("b", 100), ("c", 1000))]
    got = {r.sku_id: r.forecast_units for r in purchasing.forecast_sku_demand(sales(spark, rows), FIRST).collect()}
    assert got == {"a": pytest.approx(90), "b": pytest.approx(900), "c": pytest.approx(9000)}
    later = rows + [("a", FIRST, 10**6), ("new", FIRST, 5)]
    assert {r.sku_id: r.forecast_units for r in purchasing.forecast_sku_demand(sales(spark, later), FIRST).collect()} == got
    assert purchasing.forecast_sku_demand(sales(spark, []), FIRST).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_errs_by_a_tenth_more_than_the_plain_average_at_most(spark, scale):
    actual = """SELECT sku_id, SUM(quantity) FILTER (date_id < DATE '2025-07-24') AS before,
      COALESCE(SUM(quantity) FILTER (date_id BETWEEN DATE '2025-07-24' AND DATE '2025-07-30'), 0) AS after,
      (SELECT COUNT(DISTINCT date_id) FROM fact_sales WHERE date_id < DATE '2025-07-24') AS days
      FROM fact_sales GROUP BY sku_id HAVING before IS NOT NULL"""
    truth = {sku: (before, after, 7 * before / days) for sku, before, after, days in sql_rows(scale_dir(scale), actual)}
    got = {r.sku_id: r for r in queries.forecast_sku_demand(spark, scale_dir(scale)).collect()}
    assert {sku: r.units_before for sku, r in got.items()} == {sku: t[0] for sku, t in truth.items()}
    error = sum((got[sku].forecast_units - float(after)) ** 2 for sku, (_, after, _) in truth.items())
    plain = sum((float(average) - float(after)) ** 2 for _, after, average in truth.values())
    assert error <= 1.1 * plain, error / plain
