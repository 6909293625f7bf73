"""Purchasing reports as queries of (session, table folder), with reference SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import purchasing
from tillroll.plans.loading import PRICED_LINES_SQL
from tillroll.sources.tables import TableSource

FORECAST_FROM = dt.date(2025, 7, 24)


def sku_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """SKUs sorted into those that bring most revenue (A), some (B) and little (C)."""
    return purchasing.sku_abc_classes(TableSource(spark, source_dir).table("fact_sales"))


SKU_ABC_CLASSES_SQL = """
WITH totals AS (SELECT sku_id, SUM(revenue) AS revenue FROM fact_sales GROUP BY sku_id),
running AS (
  SELECT sku_id, row_number() OVER o AS position, revenue, SUM(revenue) OVER o AS running_revenue, SUM(revenue) OVER () AS total
  FROM totals WINDOW o AS (ORDER BY revenue DESC, sku_id ROWS UNBOUNDED PRECEDING))
SELECT sku_id, position, revenue, running_revenue,
       CASE WHEN total <= 0 THEN 'C' WHEN (running_revenue - revenue) * 100 < total * 80 THEN 'A'
            WHEN (running_revenue - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS class
FROM running
"""


def forecast_sku_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units of each SKU that the chain will sell in the week from 2025-07-24 on."""
    return purchasing.forecast_sku_demand(TableSource(spark, source_dir).table("fact_sales"), FORECAST_FROM)


def profit_at_sale_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far profit is off per day and brand because lines are costed at the latest price."""
    t = TableSource(spark, source_dir)
    return purchasing.profit_at_sale_cost(*[t.table(n) for n in ("staging_receipts", "promotions", "sku_costs", "sku_compensations")])


PROFIT_AT_SALE_COST_SQL = f"""
WITH costed AS (
  SELECT *, (SELECT c.cost_price FROM sku_costs c WHERE c.sku_id = m.sku_id AND c.updated_at <= m.datetime
             ORDER BY c.updated_at DESC LIMIT 1) AS then_price
  FROM ({PRICED_LINES_SQL}) m),
profits AS (
  SELECT datetime::DATE AS sale_date, brand, profit AS latest,
         CAST(rev - then_price * quantity + pct * 0.01 * (then_price * quantity) AS DECIMAL(10,2)) AS sale
  FROM costed)
SELECT sale_date, brand, COUNT(latest + sale) AS lines,
       SUM(latest) FILTER (sale IS NOT NULL) AS latest_profit, SUM(sale) FILTER (latest IS NOT NULL) AS sale_profit,
       SUM(latest - sale) AS difference, COUNT(*) FILTER (latest IS NOT NULL AND sale IS NULL) AS no_cost_at_sale
FROM profits GROUP BY ALL
"""
