"""Reports on stores, brands and promotions as queries of (session, table folder), with reference SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import assortment
from tillroll.sources.tables import TableSource

RUN_DATE = dt.date(2025, 7, 31)


def brand_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which brands customers buy together."""
    return assortment.brand_affinity(TableSource(spark, source_dir).table("fact_sales"))


BRAND_AFFINITY_SQL = """
WITH held AS (SELECT DISTINCT receipt_id, brand FROM fact_sales),
single AS (SELECT brand, COUNT(*) AS n FROM held GROUP BY brand)
SELECT p.*, x.n AS baskets_a, y.n AS baskets_b,
       p.baskets::DOUBLE * (SELECT COUNT(DISTINCT receipt_id) FROM held) / (x.n::DOUBLE * y.n) AS lift
FROM (SELECT a.brand AS brand_a, b.brand AS brand_b, COUNT(*) AS baskets
      FROM held a JOIN held b ON a.receipt_id = b.receipt_id AND a.brand < b.brand GROUP BY ALL) p
JOIN single x ON x.brand = brand_a JOIN single y ON y.brand = brand_b
"""


def store_feed_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days before 2025-07-31 on which a trading store has no facts."""
    t = TableSource(spark, source_dir)
    return assortment.store_feed_gaps(t.table("fact_sales"), t.table("staging_receipts"), RUN_DATE)


STORE_FEED_GAPS_SQL = """
WITH calendar AS (
  SELECT store_id, unnest(generate_series(MIN(date_id), DATE '2025-07-30', INTERVAL 1 DAY))::DATE AS day
  FROM fact_sales WHERE date_id < DATE '2025-07-31' GROUP BY store_id),
missing AS (
  SELECT store_id, day, day - CAST(row_number() OVER (PARTITION BY store_id ORDER BY day) AS INTEGER) AS run
  FROM calendar c WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.store_id = c.store_id AND f.date_id = c.day)),
gaps AS (SELECT store_id, MIN(day) AS first_day, MAX(day) AS last_day, COUNT(*) AS days FROM missing GROUP BY store_id, run)
SELECT g.*, (SELECT COUNT(*) FROM staging_receipts s
             WHERE s.store_id = g.store_id AND s.datetime::DATE BETWEEN g.first_day AND g.last_day) AS staged_lines
FROM gaps g
"""


def promotion_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales of each promotion's SKUs inside and outside its interval."""
    t = TableSource(spark, source_dir)
    return assortment.promotion_effect(t.table("fact_sales"), t.table("promotions"))


PROMOTION_EFFECT_SQL = """
WITH days AS (SELECT DISTINCT date_id FROM fact_sales),
valid AS (SELECT row_number() OVER () AS i, *, start_date::DATE AS first, end_date::DATE AS last FROM promotions WHERE start_date <= end_date),
split AS (
  SELECT promotion_id, sku_id, d.date_id BETWEEN first AND last AS inside, d.date_id,
         (SELECT SUM(quantity) FROM fact_sales f WHERE f.sku_id = v.sku_id AND f.date_id = d.date_id) AS units,
         (SELECT SUM(revenue) FROM fact_sales f WHERE f.sku_id = v.sku_id AND f.date_id = d.date_id) AS revenue
  FROM valid v CROSS JOIN days d),
sums AS (
  SELECT promotion_id, COUNT(*) FILTER (inside) AS days_inside, COUNT(*) FILTER (NOT inside) AS days_outside,
         COALESCE(SUM(units) FILTER (inside), 0) AS ui, COALESCE(SUM(units) FILTER (NOT inside), 0) AS uo,
         COALESCE(SUM(revenue) FILTER (inside), 0) AS ri, COALESCE(SUM(revenue) FILTER (NOT inside), 0) AS ro
  FROM split GROUP BY promotion_id)
SELECT promotion_id, (SELECT COUNT(*) FROM valid v WHERE v.promotion_id = s.promotion_id) AS skus, days_inside, days_outside,
       ui::DOUBLE / NULLIF(days_inside, 0), uo::DOUBLE / NULLIF(days_outside, 0),
       ri::DOUBLE / NULLIF(days_inside, 0), ro::DOUBLE / NULLIF(days_outside, 0)
FROM sums s
"""


def store_margin_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's stores by margin, with the brands that drive their gap to the chain."""
    return assortment.store_margin_ranking(TableSource(spark, source_dir).table("fact_sales"))


#: Amounts are whole cents here, and a ratio n / d rounds to sign * ((20000 |n| + |d|) // (2 |d|)) ten-thousandths.
STORE_MARGIN_RANKING_SQL = """
CREATE OR REPLACE TEMP MACRO ratio(n, d) AS
  CAST(sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(18,0)) * 0.0001;
WITH brands AS (
  SELECT date_id, store_id, brand, CAST(SUM(profit) * 100 AS HUGEINT) AS p, CAST(SUM(revenue) * 100 AS HUGEINT) AS r
  FROM fact_sales GROUP BY ALL),
stores AS (SELECT date_id, store_id, SUM(p)::HUGEINT AS p, SUM(r)::HUGEINT AS r FROM brands GROUP BY ALL),
chain AS (SELECT date_id, SUM(p)::HUGEINT AS p, SUM(r)::HUGEINT AS r FROM brands GROUP BY ALL),
margins AS (
  SELECT s.*, c.p AS cp, c.r AS cr, CASE WHEN s.r = 0 THEN 0.0000 ELSE ratio(s.p, s.r) END AS store_margin,
         CASE WHEN c.r = 0 THEN 0.0000 ELSE ratio(c.p, c.r) END AS chain_margin
  FROM stores s JOIN chain c USING (date_id))
SELECT b.date_id, b.store_id, b.brand,
       1 + (SELECT COUNT(*) FROM margins o WHERE o.date_id = m.date_id
            AND (o.store_margin > m.store_margin OR (m.store_margin IS NULL AND o.store_margin IS NOT NULL))) AS store_rank,
       store_margin, chain_margin,
       CASE WHEN m.r <> 0 AND store_margin IS NOT NULL AND chain_margin IS NOT NULL
            THEN CASE WHEN cr = 0 THEN ratio(COALESCE(b.p, 0), m.r) ELSE ratio(COALESCE(b.p, 0) * cr - cp * b.r, cr * m.r) END END AS brand_effect
FROM brands b JOIN margins m USING (date_id, store_id)
"""


def late_lines_not_loaded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged lines of closed days before 2025-07-31, which the daily load will never pick up."""
    t = TableSource(spark, source_dir)
    return assortment.late_lines(t.table("staging_receipts"), t.table("fact_sales"), RUN_DATE)


LATE_LINES_NOT_LOADED_SQL = """
SELECT receipt_id, sku_id, datetime::DATE AS sale_date, store_id, datetime, brand, price, quantity, discount, promotion_id, batch_id
FROM staging_receipts s
WHERE datetime < TIMESTAMP '2025-07-31' AND datetime::DATE IN (SELECT date_id FROM fact_sales)
  AND NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.receipt_id = s.receipt_id AND f.sku_id = s.sku_id)
QUALIFY row_number() OVER (PARTITION BY receipt_id, sku_id ORDER BY batch_id, ingest_seq, source_partition, item_pos) = 1
"""
