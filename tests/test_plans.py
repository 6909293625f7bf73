"""Plan shapes that matter at scale: no Python in the hot path, no nested-loop or
cartesian joins, filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import pytest

from tillroll.plans import assortment, loading, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(loading.staged_lines_for_day(spark, small_dir))
    assert "PushedFilters: [IsNotNull(datetime), GreaterThanOrEqual(datetime" in plan


def test_history_join_reads_only_key_columns(spark, small_dir):
    plan = _plan(loading.new_facts(spark, small_dir))
    fact_scans = [line for line in plan.splitlines() if "fact_sales" in line and "ReadSchema" in line]
    assert fact_scans
    for line in fact_scans:
        assert "ReadSchema: struct<receipt_id:string,sku_id:string>" in line


@pytest.mark.parametrize("query", [quality.orphan_facts, assortment.store_margin_ranking], ids=lambda q: q.__name__)
def test_facts_are_scanned_once(spark, small_dir, query):
    scans = [line for line in _plan(query(spark, small_dir)).splitlines() if "FileScan" in line and "fact_sales" in line]
    assert len(scans) == 1


def test_load_reads_one_staging_folder(spark, small_dir):
    import datetime as dt

    from tillroll.operators import enrich
    from tillroll.sources.warehouse import seeded_warehouse

    wh = seeded_warehouse(spark, small_dir)
    run = dt.date(2025, 7, 31)
    facts = enrich.enrich_sales(
        wh.staging_for_day(run),
        wh.table("promotions"),
        wh.table("sku_costs"),
        wh.table("sku_compensations"),
        wh.table("fact_sales"),
        run,
    )
    scans = [line for line in _plan(facts).splitlines() if "FileScan" in line and "staging_receipts" in line]
    assert scans
    files = wh.staging_for_day(run).inputFiles()
    assert files and all("/sale_date=2025-07-31/" in f for f in files)
    assert len(files) < len(wh.table("staging_receipts").inputFiles())


def test_dashboard_refresh_reads_one_fact_folder(spark, small_dir):
    import datetime as dt

    from tillroll.operators import dashboard
    from tillroll.sources.warehouse import seeded_warehouse

    wh = seeded_warehouse(spark, small_dir)
    fresh = dashboard.fresh_dashboard_rows(wh.table("fact_sales"), dt.date(2025, 7, 31))
    scans = [line for line in _plan(fresh).splitlines() if "FileScan" in line and "fact_sales" in line]
    assert scans and all("PartitionFilters: [isnotnull(date_id" in line for line in scans)


def test_first_arrivals_limit_before_the_shuffle(spark, small_dir):
    plan = _plan(loading.enrich_sales(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan
