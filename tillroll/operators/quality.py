"""Data-quality checks: logical keys, foreign keys, brand conflicts and stored measures.

Parquet enforces no keys, so these checks take the place of the primary and
foreign key constraints of a relational warehouse. All of them are
aggregates or anti joins; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from tillroll.operators.enrich import latest_cost
from tillroll.operators.joins import lookup_join
from tillroll.schemas import LINE_KEY, STAGING_COLUMNS

# Logical keys of the warehouse tables, checked before every load.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "sku_costs": ("sku_id", "updated_at"),
    "sku_compensations": ("sku_id",),
    "promotions": ("promotion_id", "sku_id"),
    "dim_sku": ("sku_id",),
    "dim_store": ("store_id",),
    "dim_date": ("date_id",),
    "fact_sales": ("receipt_id", "sku_id"),
    "sales_dashboard_today": ("brand",),
}

# The lookups whose keys must hold before a load may write anything.
LOOKUP_TABLES = ("sku_costs", "sku_compensations", "promotions")


def key_part_text(c: Column, dtype) -> Column:
    """A key part as text: dates YYYY-MM-DD; timestamps YYYY-MM-DD HH:MM:SS with
    a six-digit fraction only when it is non-zero; NULL as empty text."""
    if isinstance(dtype, DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, (TimestampNTZType, TimestampType)):
        base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        fraction = F.date_format(c, "SSSSSS")
        text = F.when(fraction == "000000", base).otherwise(F.concat(base, F.lit("."), fraction))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def key_violations(df: DataFrame, key: tuple[str, ...], table_name: str) -> DataFrame:
    """Key values with a NULL part or held by more than one row, with row counts."""
    types = {f.name: f.dataType for f in df.schema.fields}
    has_null = F.lit(False)
    for k in key:
        has_null = has_null | F.col(k).isNull()
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    parts = [key_part_text(F.col(k), types[k]) for k in key]
    return counted.where(has_null | (F.col("rows") > 1)).select(
        F.lit(table_name).alias("table_name"),
        F.concat_ws("|", *parts).alias("key_text"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def table_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key violations of every given table, in one result."""
    out = None
    for name, key in TABLE_KEYS.items():
        if name not in tables:
            continue
        v = key_violations(tables[name], key, name)
        out = v if out is None else out.unionByName(v)
    return out


def staging_key_violations(staging: DataFrame) -> DataFrame:
    """(receipt_id, sku_id) pairs staged more than once, with full-row and date counts."""
    rows = staging.groupBy(*LINE_KEY, *[c for c in STAGING_COLUMNS if c not in LINE_KEY]).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    return (
        rows.groupBy(*LINE_KEY)
        .agg(
            F.sum("_copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.countDistinct(F.to_date("datetime")).alias("dates"),
        )
        .where(F.col("rows") > 1)
    )


def orphan_facts(
    facts: DataFrame, dim_sku: DataFrame, dim_store: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """One row per fact and dimension its non-NULL foreign key is missing from, in one pass over the facts."""
    rows, missing = facts.select("receipt_id", "sku_id", "store_id", "date_id"), []
    for column, dim, name in (("sku_id", dim_sku, "dim_sku"), ("store_id", dim_store, "dim_store"), ("date_id", dim_date, "dim_date")):
        members = dim.select(column).distinct().withColumn(name, F.lit(True))
        rows = lookup_join(rows, members, [column], "left", bound=dim)
        missing.append(F.when(F.col(column).isNotNull() & F.col(name).isNull(), F.lit(name)))
    return rows.select("receipt_id", "sku_id", F.explode(F.array_compact(F.array(*missing))).alias("missing_dim"))


def sku_brand_conflicts(staging: DataFrame, facts: DataFrame, dim_sku: DataFrame) -> DataFrame:
    """SKUs seen under two or more brand texts, with the sorted texts and the dimension's brand.

    Pairs are deduplicated with a partial aggregate first, so a hot SKU ships
    one row per distinct brand and task; the collected list per SKU holds only
    its distinct brand texts.
    """
    pairs = (
        staging.select("sku_id", "brand")
        .unionByName(facts.select("sku_id", "brand"))
        .where(F.col("sku_id").isNotNull() & F.col("brand").isNotNull())
        .distinct()
    )
    conflicts = (
        pairs.groupBy("sku_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("brand")).alias("brands"))
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    dims = dim_sku.groupBy("sku_id").agg(F.min("brand").alias("dim_brand"))
    return lookup_join(conflicts, dims, ["sku_id"], "left", bound=dim_sku)


def profit_rounding_gaps(facts: DataFrame) -> DataFrame:
    """Facts whose stored profit differs from revenue - cost + compensation of stored parts."""
    parts = F.col("revenue") - F.col("cost") + F.col("compensation")
    return (
        facts.where(
            F.col("profit").isNotNull()
            & F.col("revenue").isNotNull()
            & F.col("cost").isNotNull()
            & F.col("compensation").isNotNull()
        )
        .withColumn("parts_sum", parts.cast("decimal(12,2)"))
        .where(F.col("profit") != F.col("parts_sum"))
        .select(
            "receipt_id",
            "sku_id",
            "profit",
            "parts_sum",
            (F.col("profit") - F.col("parts_sum")).cast("decimal(13,2)").alias("gap"),
        )
    )


def negative_revenue_facts(facts: DataFrame) -> DataFrame:
    """Facts whose per-unit discount exceeded the price."""
    return facts.where(F.col("revenue") < 0).select(
        "receipt_id", "sku_id", "date_id", "brand", "price", "discount", "quantity", "revenue"
    )


def invalid_promotions(promotions: DataFrame, costs: DataFrame) -> DataFrame:
    """Promotion rows that can never apply, or discount more than the SKU's latest cost."""
    newest = latest_cost(costs).select("sku_id", F.col("cost_price").alias("_latest_cost"))
    looked = lookup_join(promotions, newest, ["sku_id"], "left", bound=costs)
    problems = F.filter(
        F.array(
            F.when(F.col("start_date").isNull() | F.col("end_date").isNull(), F.lit("null_bound")),
            F.when(F.col("start_date") > F.col("end_date"), F.lit("inverted")),
            F.when(F.col("discount_value") > F.col("_latest_cost"), F.lit("over_cost")),
        ),
        lambda p: p.isNotNull(),
    )
    return (
        looked.select("promotion_id", "sku_id", problems.alias("problems"))
        .where(F.size("problems") > 0)
    )


def stale_cost_facts(facts: DataFrame, costs: DataFrame) -> DataFrame:
    """Facts whose stored cost price is not the SKU's latest (NULL on one side differs)."""
    newest = latest_cost(costs).select(
        "sku_id",
        F.col("cost_price").alias("latest_cost"),
        F.col("updated_at").alias("latest_updated_at"),
    )
    joined = lookup_join(
        facts.select("receipt_id", "sku_id", "date_id", "cost_price"),
        newest,
        ["sku_id"],
        "inner",
        bound=costs,
    )
    return joined.where(~F.col("cost_price").eqNullSafe(F.col("latest_cost"))).select(
        "receipt_id",
        "sku_id",
        "date_id",
        F.col("cost_price").alias("stored_cost"),
        "latest_cost",
        "latest_updated_at",
    )
