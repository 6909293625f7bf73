"""Queries over staged lines and lookups that prepare a load, writing nothing.

Each query takes a Spark session and the folder holding the exported tables,
and returns a DataFrame. The ``*_SQL`` constants state the same result in
plain SQL over tables of the same names; the tests run them in DuckDB and
compare. Lookups in the SQL are correlated subqueries, deliberately unlike
the joins of the Spark plans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import dashboard, enrich
from tillroll.schemas import STAGING_COLUMNS
from tillroll.sources.tables import TableSource

RUN_DATE = dt.date(2025, 7, 31)


def staged_lines_for_day(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Staged lines whose sale falls on the run date, repeats kept."""
    t = TableSource(spark, source_dir)
    return enrich.lines_on_day(t.table("staging_receipts"), run_date).select(*STAGING_COLUMNS)


STAGED_LINES_FOR_DAY_SQL = """
SELECT * FROM staging_receipts
WHERE datetime >= TIMESTAMP '2025-07-31 00:00:00' AND datetime < TIMESTAMP '2025-08-01 00:00:00'
"""


def dedupe_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One staged line per (receipt_id, sku_id) over every date: the first arrival."""
    t = TableSource(spark, source_dir)
    return enrich.first_arrivals(t.table("staging_receipts")).select(*STAGING_COLUMNS)


_FIRST_ARRIVALS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY receipt_id, sku_id
         ORDER BY batch_id, ingest_seq, source_partition, item_pos) AS rn
  FROM {source}) WHERE rn = 1
"""

DEDUPE_LINES_SQL = _FIRST_ARRIVALS_SQL.format(source="staging_receipts")


def new_facts(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    """The run date's first-arrival lines whose key is not yet a fact on any date."""
    t = TableSource(spark, source_dir)
    return enrich.new_lines(
        t.table("staging_receipts"), t.table("fact_sales"), run_date
    ).select(*STAGING_COLUMNS)


NEW_FACTS_SQL = f"""
SELECT * FROM ({_FIRST_ARRIVALS_SQL.format(source="(" + STAGED_LINES_FOR_DAY_SQL + ")")}) f
WHERE NOT EXISTS (SELECT 1 FROM fact_sales x WHERE x.receipt_id = f.receipt_id AND x.sku_id = f.sku_id)
"""


def _new_lines(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> tuple[TableSource, DataFrame]:
    t = TableSource(spark, source_dir)
    return t, enrich.new_lines(t.table("staging_receipts"), t.table("fact_sales"), run_date)


def active_promotions(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Per new line, the discount of the promotion active at the moment of sale."""
    t, lines = _new_lines(spark, source_dir, run_date)
    return enrich.with_active_promotion(lines, t.table("promotions")).select(
        "receipt_id", "sku_id", "promo_discount"
    )


_PROMO_LOOKUP_SQL = """(SELECT p.discount_value FROM promotions p
   WHERE p.promotion_id = n.promotion_id AND p.sku_id = n.sku_id
     AND n.datetime BETWEEN p.start_date AND p.end_date
   ORDER BY p.discount_value LIMIT 1)"""

ACTIVE_PROMOTIONS_SQL = f"""
SELECT n.receipt_id, n.sku_id, {_PROMO_LOOKUP_SQL} AS promo_discount
FROM ({NEW_FACTS_SQL}) n
"""


def effective_discount(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Per new line, its per-unit discount and where it came from."""
    t, lines = _new_lines(spark, source_dir, run_date)
    priced = enrich.with_effective_discount(enrich.with_active_promotion(lines, t.table("promotions")))
    return priced.select(
        "receipt_id",
        "sku_id",
        F.col("effective_discount").alias("discount"),
        F.col("discount_source").alias("source"),
    )


EFFECTIVE_DISCOUNT_SQL = f"""
SELECT receipt_id, sku_id,
       CAST(COALESCE(discount, promo, 0) AS DECIMAL(10,2)) AS discount,
       CASE WHEN discount IS NOT NULL THEN 'line' WHEN promo IS NOT NULL THEN 'promotion'
            ELSE 'none' END AS source
FROM (SELECT n.*, {_PROMO_LOOKUP_SQL} AS promo FROM ({NEW_FACTS_SQL}) n)
"""


def latest_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each SKU's newest cost price, whatever its date."""
    t = TableSource(spark, source_dir)
    return enrich.latest_cost(t.table("sku_costs")).select("sku_id", "cost_price", "updated_at")


LATEST_COST_SQL = """
SELECT sku_id, cost_price, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY updated_at DESC) AS rn FROM sku_costs)
WHERE rn = 1
"""

# Line measures in SQL: exact decimals, one rounding per measure, and the margin
# rounded half away from zero from the exact ratio using integer arithmetic.
_MEASURES_SQL = """
SELECT *,
  CAST(rev AS DECIMAL(10,2)) AS revenue,
  CAST(cst AS DECIMAL(10,2)) AS cost,
  CAST(comp AS DECIMAL(10,2)) AS compensation,
  CAST(rev - cst + comp AS DECIMAL(10,2)) AS profit,
  CASE WHEN rev = 0 THEN CAST(0 AS DECIMAL(5,2))
       WHEN rev - cst + comp IS NULL THEN NULL
       ELSE CAST(CAST(sign(pp) * sign(rr) * ((200 * abs(pp) + abs(rr)) // (2 * abs(rr))) AS DECIMAL(20,0))
                 * 0.01 AS DECIMAL(5,2)) END AS profit_margin
FROM (
  SELECT *, CAST((rev - cst + comp) * 1000000 AS HUGEINT) AS pp, CAST(rev * 1000000 AS HUGEINT) AS rr
  FROM (
    SELECT *, (price - d) * quantity AS rev, cp * quantity AS cst, pct * 0.01 * (cp * quantity) AS comp
    FROM (
      SELECT n.*,
        COALESCE(n.discount, {promo}, 0) AS d,
        (SELECT c.cost_price FROM sku_costs c WHERE c.sku_id = n.sku_id ORDER BY c.updated_at DESC LIMIT 1) AS cp,
        (SELECT r.compensation_percent FROM sku_compensations r WHERE r.sku_id = n.sku_id LIMIT 1) AS pct
      FROM ({lines}) n)))
"""


def line_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every first-arrival staged line of any date, priced with all measures."""
    t = TableSource(spark, source_dir)
    lines = enrich.first_arrivals(t.table("staging_receipts"))
    priced = enrich.priced_lines(
        lines, t.table("promotions"), t.table("sku_costs"), t.table("sku_compensations")
    )
    return priced.select(
        "receipt_id",
        "sku_id",
        F.col("effective_discount").alias("discount"),
        "cost_price",
        "compensation_percent",
        "revenue",
        "cost",
        "compensation",
        "profit",
        "profit_margin",
    )


PRICED_LINES_SQL = _MEASURES_SQL.format(promo=_PROMO_LOOKUP_SQL, lines=DEDUPE_LINES_SQL)

LINE_MEASURES_SQL = f"""
SELECT receipt_id, sku_id, CAST(d AS DECIMAL(10,2)) AS discount, cp AS cost_price,
       pct AS compensation_percent, revenue, cost, compensation, profit, profit_margin
FROM ({PRICED_LINES_SQL})
"""


def _enriched(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    t = TableSource(spark, source_dir)
    return enrich.enrich_sales(
        t.table("staging_receipts"),
        t.table("promotions"),
        t.table("sku_costs"),
        t.table("sku_compensations"),
        t.table("fact_sales"),
        run_date,
    )


def enrich_sales(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    """The run date's new fact rows, fully priced, without writing them."""
    return _enriched(spark, source_dir, run_date)


ENRICH_SALES_SQL = f"""
SELECT receipt_id, store_id, DATE '2025-07-31' AS date_id, sku_id, brand, quantity, price,
       CAST(d AS DECIMAL(10,2)) AS discount, cp AS cost_price, pct AS compensation_percent,
       revenue, cost, compensation, profit, profit_margin
FROM ({_MEASURES_SQL.format(promo=_PROMO_LOOKUP_SQL, lines=NEW_FACTS_SQL)})
"""


def brand_sales_today(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Today's sales, profit and margin per brand straight from staging; writes nothing."""
    return dashboard.dashboard_from_facts(_enriched(spark, source_dir, run_date))


_DASHBOARD_SQL = """
SELECT brand, total_sales, total_discounts, total_cost, total_compensation, total_profit,
  CASE WHEN total_sales = 0 THEN CAST(0 AS DECIMAL(5,2))
       WHEN total_profit IS NULL THEN NULL
       ELSE CAST(CAST(sign(pp) * sign(rr) * ((200 * abs(pp) + abs(rr)) // (2 * abs(rr))) AS DECIMAL(20,0))
                 * 0.01 AS DECIMAL(5,2)) END AS profit_margin
FROM (
  SELECT *, CAST(total_profit * 100 AS HUGEINT) AS pp, CAST(total_sales * 100 AS HUGEINT) AS rr
  FROM (
    SELECT {keys},
      CAST(SUM(revenue) AS DECIMAL(15,2)) AS total_sales,
      CAST(SUM(discount * quantity) AS DECIMAL(15,2)) AS total_discounts,
      CAST(SUM(cost) AS DECIMAL(15,2)) AS total_cost,
      CAST(SUM(compensation) AS DECIMAL(15,2)) AS total_compensation,
      CAST(SUM(profit) AS DECIMAL(15,2)) AS total_profit
    FROM ({facts}) GROUP BY {keys}))
"""

BRAND_SALES_TODAY_SQL = _DASHBOARD_SQL.format(keys="brand", facts=ENRICH_SALES_SQL)


def lines_missing_lookups(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    """New lines whose profit will be unknown because a cost or a rate is missing."""
    t, lines = _new_lines(spark, source_dir, run_date)
    looked = enrich.with_cost_and_rate(lines, t.table("sku_costs"), t.table("sku_compensations"))
    return looked.select(
        "receipt_id",
        "sku_id",
        "brand",
        F.col("cost_price").isNotNull().alias("has_cost"),
        F.col("compensation_percent").isNotNull().alias("has_rate"),
    ).where(~(F.col("has_cost") & F.col("has_rate")))


LINES_MISSING_LOOKUPS_SQL = f"""
SELECT receipt_id, sku_id, brand, has_cost, has_rate FROM (
  SELECT n.receipt_id, n.sku_id, n.brand,
    (SELECT c.cost_price FROM sku_costs c WHERE c.sku_id = n.sku_id ORDER BY c.updated_at DESC LIMIT 1) IS NOT NULL AS has_cost,
    (SELECT r.compensation_percent FROM sku_compensations r WHERE r.sku_id = n.sku_id LIMIT 1) IS NOT NULL AS has_rate
  FROM ({NEW_FACTS_SQL}) n)
WHERE NOT (has_cost AND has_rate)
"""


def promotion_usage(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Per promotion: new lines it discounted, units, discount money and negative-revenue lines."""
    t, lines = _new_lines(spark, source_dir, run_date)
    priced = enrich.with_effective_discount(enrich.with_active_promotion(lines, t.table("promotions")))
    return (
        priced.where(F.col("discount_source") == "promotion")
        .groupBy("promotion_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum(F.col("effective_discount") * F.col("quantity")).cast("decimal(38,2)").alias("promo_discount_total"),
            F.count(F.when(F.col("effective_discount") > F.col("price"), 1)).alias("negative_revenue_lines"),
        )
    )


PROMOTION_USAGE_SQL = f"""
SELECT promotion_id, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(promo * quantity) AS DECIMAL(38,2)) AS promo_discount_total,
       COUNT(*) FILTER (WHERE promo > price) AS negative_revenue_lines
FROM (SELECT n.*, {_PROMO_LOOKUP_SQL} AS promo FROM ({NEW_FACTS_SQL}) n)
WHERE discount IS NULL AND promo IS NOT NULL
GROUP BY promotion_id
"""


def receipt_totals_today(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Basket value and profit per receipt over the run date's new facts."""
    facts = _enriched(spark, source_dir, run_date)
    return facts.groupBy("receipt_id").agg(
        F.min("store_id").alias("store_id"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("profit").cast("decimal(38,2)").alias("profit"),
        (F.count(F.when(F.col("profit").isNull(), 1)) == 0).alias("complete"),
    )


RECEIPT_TOTALS_TODAY_SQL = f"""
SELECT receipt_id, MIN(store_id) AS store_id, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue, CAST(SUM(profit) AS DECIMAL(38,2)) AS profit,
       COUNT(*) FILTER (WHERE profit IS NULL) = 0 AS complete
FROM ({ENRICH_SALES_SQL}) GROUP BY receipt_id
"""
