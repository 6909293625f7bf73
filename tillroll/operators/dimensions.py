"""Dimension maintenance: new SKU, store and date members found in staging.

Dimensions are insert-only: a member is added once and never changed. Each
function returns only the members the dimension lacks (ids compared exactly
as text), so appending the result twice is impossible by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.enrich import first_arrivals
from tillroll.operators.joins import lookup_join


def new_sku_members(staging: DataFrame, dim_sku: DataFrame) -> DataFrame:
    """SKUs missing from dim_sku, each with the brand of its first staged arrival.

    The anti join runs first, so only lines of new SKUs reach the shuffle of
    the first-arrival window; a hot SKU already in the dimension never does.
    """
    unknown = lookup_join(
        staging.where(F.col("sku_id").isNotNull()),
        dim_sku.select("sku_id"),
        ["sku_id"],
        "left_anti",
        bound=dim_sku,
    )
    return first_arrivals(unknown, key=("sku_id",)).select("sku_id", "brand")


def new_store_members(staging: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Stores missing from dim_store."""
    stores = staging.where(F.col("store_id").isNotNull()).select("store_id").distinct()
    return lookup_join(stores, dim_store.select("store_id"), ["store_id"], "left_anti", bound=dim_store)


def calendar_parts(dates: DataFrame) -> DataFrame:
    """day, month, year and the English weekday name of a ``date_id`` column."""
    d = F.col("date_id")
    return dates.select(
        d,
        F.dayofmonth(d).cast("int").alias("day"),
        F.month(d).cast("int").alias("month"),
        F.year(d).cast("int").alias("year"),
        F.date_format(d, "EEEE").alias("weekday"),
    )


def new_date_members(staging: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sale dates missing from dim_date, with their calendar parts. Gaps stay unfilled."""
    dates = staging.where(F.col("datetime").isNotNull()).select(
        F.to_date("datetime").alias("date_id")
    ).distinct()
    missing = lookup_join(dates, dim_date.select("date_id"), ["date_id"], "left_anti", bound=dim_date)
    return calendar_parts(missing)
