"""Per-brand dashboard: daily totals, margin and the upsert into the current view.

Brand totals are a single-key hash aggregate: each task pre-aggregates its
rows per brand before the shuffle, so a brand holding a large share of the
facts costs one partial row per task, not a skewed reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import margin
from tillroll.operators.enrich import as_date
from tillroll.schemas import DASHBOARD_COLUMNS

TOTAL_TYPE = "decimal(15,2)"


def _total_exprs() -> list:
    return [
        F.sum("revenue").cast(TOTAL_TYPE).alias("total_sales"),
        F.sum(F.col("discount") * F.col("quantity")).cast(TOTAL_TYPE).alias("total_discounts"),
        F.sum("cost").cast(TOTAL_TYPE).alias("total_cost"),
        F.sum("compensation").cast(TOTAL_TYPE).alias("total_compensation"),
        F.sum("profit").cast(TOTAL_TYPE).alias("total_profit"),
    ]


def facts_on_day(facts: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Facts of one date; on a date-partitioned table this prunes to one folder."""
    return facts.where(F.col("date_id") == F.lit(as_date(run_date)))


def totals_by(facts: DataFrame, *keys: str) -> DataFrame:
    """The five dashboard sums per key. Each sum skips NULLs on its own."""
    return facts.groupBy(*keys).agg(*_total_exprs())


def with_margin(totals: DataFrame) -> DataFrame:
    """Summed profit over summed sales, 0 when sales are 0, from the exact ratio."""
    return totals.withColumn(
        "profit_margin", margin(F.col("total_profit"), F.col("total_sales")).try_cast("decimal(5,2)")
    )


def brand_totals(facts: DataFrame, run_date: dt.date | str) -> DataFrame:
    return totals_by(facts_on_day(facts, run_date), "brand")


def brand_margin(facts: DataFrame, run_date: dt.date | str) -> DataFrame:
    return with_margin(brand_totals(facts, run_date)).select("brand", "profit_margin")


def fresh_dashboard_rows(facts: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Dashboard rows recomputed from the run date's facts, one per brand."""
    return with_margin(brand_totals(facts, run_date)).select(*DASHBOARD_COLUMNS)


def dashboard_from_facts(fact_rows: DataFrame) -> DataFrame:
    """Dashboard rows for a set of fact rows of one day, one per brand."""
    return with_margin(totals_by(fact_rows, "brand")).select(*DASHBOARD_COLUMNS)


def upsert_dashboard(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh rows replace all six measures of their brand; other brands stay.

    Brands match exactly. The current dashboard holds one row per brand, so
    this is an anti join plus a union; the result is a new version of the
    table, never an in-place update.
    """
    kept = current.join(fresh.select("brand"), ["brand"], "left_anti")
    return kept.select(*DASHBOARD_COLUMNS).unionByName(fresh.select(*DASHBOARD_COLUMNS))


def dashboard_changes(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """What an upsert does per brand: inserted, replaced or kept, with old and new sales."""
    return (
        current.select("brand", F.col("total_sales").alias("old_total_sales"), F.lit(True).alias("_in_old"))
        .join(
            fresh.select("brand", F.col("total_sales").alias("_fresh_sales"), F.lit(True).alias("_in_new")),
            ["brand"],
            "full_outer",
        )
        .select(
            "brand",
            F.when(F.col("_in_old").isNull(), F.lit("inserted"))
            .when(F.col("_in_new").isNull(), F.lit("kept"))
            .otherwise(F.lit("replaced"))
            .alias("change"),
            F.col("old_total_sales").cast(TOTAL_TYPE).alias("old_total_sales"),
            F.when(F.col("_in_new").isNull(), F.col("old_total_sales"))
            .otherwise(F.col("_fresh_sales"))
            .cast(TOTAL_TYPE)
            .alias("new_total_sales"),
        )
    )
