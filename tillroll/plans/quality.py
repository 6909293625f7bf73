"""Data-quality and dimension queries of (session, table folder), with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import dimensions, enrich, ingest, quality
from tillroll.sources.tables import TableSource


def dim_sku_new_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """SKUs staged but missing from dim_sku, with the brand of their first arrival."""
    t = TableSource(spark, source_dir)
    return dimensions.new_sku_members(t.table("staging_receipts"), t.table("dim_sku"))


DIM_SKU_NEW_MEMBERS_SQL = """
SELECT sku_id, brand FROM (
  SELECT sku_id, brand, row_number() OVER (PARTITION BY sku_id
         ORDER BY batch_id, ingest_seq, source_partition, item_pos) AS rn
  FROM staging_receipts s
  WHERE sku_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_sku d WHERE d.sku_id = s.sku_id))
WHERE rn = 1
"""


def dim_store_new_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores staged but missing from dim_store."""
    t = TableSource(spark, source_dir)
    return dimensions.new_store_members(t.table("staging_receipts"), t.table("dim_store"))


DIM_STORE_NEW_MEMBERS_SQL = """
SELECT DISTINCT store_id FROM staging_receipts s
WHERE store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_store d WHERE d.store_id = s.store_id)
"""


def dim_date_new_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale dates staged but missing from dim_date, with calendar parts."""
    t = TableSource(spark, source_dir)
    return dimensions.new_date_members(t.table("staging_receipts"), t.table("dim_date"))


DIM_DATE_NEW_MEMBERS_SQL = """
SELECT date_id, CAST(day(date_id) AS INTEGER) AS day, CAST(month(date_id) AS INTEGER) AS month,
       CAST(year(date_id) AS INTEGER) AS year, dayname(date_id) AS weekday
FROM (SELECT DISTINCT CAST(datetime AS DATE) AS date_id FROM staging_receipts WHERE datetime IS NOT NULL) s
WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = s.date_id)
"""


def staging_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """(receipt_id, sku_id) pairs staged more than once."""
    return quality.staging_key_violations(TableSource(spark, source_dir).table("staging_receipts"))


STAGING_KEY_VIOLATIONS_SQL = """
SELECT receipt_id, sku_id, SUM(copies) AS rows, COUNT(*) AS distinct_rows,
       COUNT(DISTINCT CAST(datetime AS DATE)) AS dates
FROM (SELECT *, COUNT(*) AS copies FROM staging_receipts GROUP BY ALL)
GROUP BY receipt_id, sku_id HAVING SUM(copies) > 1
"""


def table_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated logical keys in lookups, dimensions, facts and dashboard."""
    t = TableSource(spark, source_dir)
    return quality.table_key_violations({name: t.table(name) for name in quality.TABLE_KEYS})


def _key_sql(table: str, parts: list[str]) -> str:
    nulls = " OR ".join(f"{p} IS NULL" for p in parts)
    cols = ", ".join(parts)
    texts = ", ".join(f"COALESCE({_text_sql(p)}, '')" for p in parts)
    return (
        f"SELECT '{table}' AS table_name, concat_ws('|', {texts}) AS key_text, COUNT(*) AS rows "
        f"FROM {table} GROUP BY {cols} HAVING COUNT(*) > 1 OR {nulls}"
    )


def _text_sql(part: str) -> str:
    if part in ("updated_at",):
        return (
            f"CASE WHEN microsecond({part}) % 1000000 = 0 THEN strftime({part}, '%Y-%m-%d %H:%M:%S') "
            f"ELSE strftime({part}, '%Y-%m-%d %H:%M:%S.%f') END"
        )
    if part in ("date_id",):
        return f"strftime({part}, '%Y-%m-%d')"
    return f"CAST({part} AS VARCHAR)"


TABLE_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _key_sql(table, list(key)) for table, key in quality.TABLE_KEYS.items()
)


def orphan_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts whose SKU, store or date has no row in its dimension."""
    t = TableSource(spark, source_dir)
    return quality.orphan_facts(
        t.table("fact_sales"), t.table("dim_sku"), t.table("dim_store"), t.table("dim_date")
    )


ORPHAN_FACTS_SQL = """
SELECT receipt_id, sku_id, 'dim_sku' AS missing_dim FROM fact_sales f
WHERE sku_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_sku d WHERE d.sku_id = f.sku_id)
UNION ALL
SELECT receipt_id, sku_id, 'dim_store' FROM fact_sales f
WHERE store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_store d WHERE d.store_id = f.store_id)
UNION ALL
SELECT receipt_id, sku_id, 'dim_date' FROM fact_sales f
WHERE date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = f.date_id)
"""


def sku_brand_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """SKUs sold under more than one brand text in staging and facts."""
    t = TableSource(spark, source_dir)
    return quality.sku_brand_conflicts(t.table("staging_receipts"), t.table("fact_sales"), t.table("dim_sku"))


SKU_BRAND_CONFLICTS_SQL = """
SELECT c.sku_id, c.brands, (SELECT MIN(d.brand) FROM dim_sku d WHERE d.sku_id = c.sku_id) AS dim_brand
FROM (
  SELECT sku_id, list_sort(list(brand)) AS brands FROM (
    SELECT DISTINCT sku_id, brand FROM (
      SELECT sku_id, brand FROM staging_receipts UNION ALL SELECT sku_id, brand FROM fact_sales)
    WHERE sku_id IS NOT NULL AND brand IS NOT NULL)
  GROUP BY sku_id HAVING COUNT(*) > 1) c
"""


def profit_rounding_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts whose rounded profit differs from the sum of their rounded parts."""
    return quality.profit_rounding_gaps(TableSource(spark, source_dir).table("fact_sales"))


PROFIT_ROUNDING_GAPS_SQL = """
SELECT receipt_id, sku_id, profit, CAST(revenue - cost + compensation AS DECIMAL(12,2)) AS parts_sum,
       CAST(profit - (revenue - cost + compensation) AS DECIMAL(13,2)) AS gap
FROM fact_sales
WHERE profit IS NOT NULL AND revenue IS NOT NULL AND cost IS NOT NULL AND compensation IS NOT NULL
  AND profit <> revenue - cost + compensation
"""


def negative_revenue_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts with negative revenue because the discount exceeded the price."""
    return quality.negative_revenue_facts(TableSource(spark, source_dir).table("fact_sales"))


NEGATIVE_REVENUE_FACTS_SQL = """
SELECT receipt_id, sku_id, date_id, brand, price, discount, quantity, revenue FROM fact_sales WHERE revenue < 0
"""


def invalid_promotions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promotion rows that can never apply or discount more than the latest cost."""
    t = TableSource(spark, source_dir)
    return quality.invalid_promotions(t.table("promotions"), t.table("sku_costs"))


INVALID_PROMOTIONS_SQL = """
SELECT promotion_id, sku_id, problems FROM (
  SELECT promotion_id, sku_id, list_filter([
      CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'null_bound' END,
      CASE WHEN start_date > end_date THEN 'inverted' END,
      CASE WHEN discount_value > (SELECT c.cost_price FROM sku_costs c WHERE c.sku_id = p.sku_id
                                  ORDER BY c.updated_at DESC LIMIT 1) THEN 'over_cost' END],
      lambda x: x IS NOT NULL) AS problems
  FROM promotions p)
WHERE len(problems) > 0
"""


def stale_cost_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored facts whose cost price is no longer the SKU's latest cost."""
    t = TableSource(spark, source_dir)
    return quality.stale_cost_facts(t.table("fact_sales"), t.table("sku_costs"))


STALE_COST_FACTS_SQL = """
SELECT f.receipt_id, f.sku_id, f.date_id, f.cost_price AS stored_cost, l.cost_price AS latest_cost,
       l.updated_at AS latest_updated_at
FROM fact_sales f JOIN (
  SELECT sku_id, cost_price, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY updated_at DESC) AS rn FROM sku_costs)
  WHERE rn = 1) l ON f.sku_id = l.sku_id
WHERE f.cost_price IS DISTINCT FROM l.cost_price
"""


def unloadable_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines arriving on the topic with a measure too large for its fact column, which would stop a load."""
    t = TableSource(spark, source_dir)
    judged = ingest.judge(ingest.as_messages(t.table("topic_records")), ingest.AT_ARRIVAL)
    lines = ingest.staged_lines(judged, ingest.AT_ARRIVAL)
    found = enrich.unloadable_lines(lines, t.table("promotions"), t.table("sku_costs"), t.table("sku_compensations"))
    return found.select(
        "source_partition", "ingest_seq", "item_pos", "receipt_id", "sku_id", "misfits", "revenue", "profit_margin"
    )
