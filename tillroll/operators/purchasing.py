"""Reports for purchasing: SKU classes by revenue, next week's demand, and profit at the cost in force at the sale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.enrich import exact_measures, first_arrivals, line_measures, sale_date, stored_measures, with_prices
from tillroll.operators.joins import maybe_broadcast
from tillroll.session import checkpoint_dir


def sku_abc_classes(facts: DataFrame, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """SKUs by revenue with running totals; A until ``a_percent`` of it is reached, then B until ``b_percent``, then C.

    The SKUs are cut into ranges of the order, each of which is ranked on its
    own and then moved by the sums of the ranges before it, so no task sees them all.
    """
    checkpoint_dir(facts.sparkSession)
    order = (F.desc("revenue"), F.asc("sku_id"))
    money = "decimal(30,2)"
    totals = facts.groupBy("sku_id").agg(F.sum("revenue").cast(money).alias("revenue"))
    ranged = totals.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("part").agg(F.count("*").alias("n"), F.sum("revenue").cast(money).alias("r")).select(
        "part",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("skus_before"),
        F.coalesce(F.sum("r").over(before), F.lit(0)).cast(money).alias("revenue_before"),
        F.sum("r").over(Window.partitionBy()).cast(money).alias("total"),
    )
    inside = Window.partitionBy("part").orderBy(*order)
    so_far = F.sum("revenue").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(money)
    ranked = ranged.join(maybe_broadcast(sums), "part").select(
        "sku_id", "revenue", "total",
        (F.col("skus_before") + F.row_number().over(inside)).alias("position"),
        (F.col("revenue_before") + so_far).cast(money).alias("running_revenue"),
    )
    below = lambda percent: (F.col("running_revenue") - F.col("revenue")) * 100 < F.col("total") * percent
    grade = F.when(F.col("total") <= 0, "C").when(below(a_percent), "A").when(below(b_percent), "B").otherwise("C")
    amount = lambda name: F.col(name).cast("decimal(38,2)").alias(name)
    return ranked.select("sku_id", "position", amount("revenue"), amount("running_revenue"), grade.alias("class"))


def forecast_sku_demand(facts: DataFrame, first_day: dt.date, days: int = 7) -> DataFrame:
    """Units that each SKU will sell in the ``days`` from ``first_day`` on, from the facts before it.

    A SKU's sales so far are drawn towards the average SKU by the share of the
    differences between SKUs that their day-to-day noise explains, and scaled from
    the days loaded to the days ahead by the chain's sales per weekday. Days
    without any fact were not loaded and don't count as days without demand.
    """
    spark = facts.sparkSession
    checkpoint_dir(spark)
    sold = facts.where(F.col("date_id") < F.lit(first_day)).groupBy("sku_id", "date_id").agg(F.sum("quantity").cast("long").alias("units"))
    sold = sold.checkpoint()
    chain = {r.date_id: r.units for r in sold.groupBy("date_id").agg(F.sum("units").alias("units")).collect()}
    everything, loaded = sum(chain.values()) or 1, max(len(chain), 1)
    shares = spark.createDataFrame([(day, units / everything) for day, units in chain.items()], "date_id date, share double")
    of_day = F.col("units").cast("double")
    skus = sold.join(F.broadcast(shares), "date_id").groupBy("sku_id").agg(
        F.sum("units").alias("units_before"), F.sum(of_day * of_day).alias("squares"), F.sum(of_day * F.col("share")).alias("in_step")
    )
    units = F.col("units_before").cast("double")
    # Squared distances of a SKU's days from its part in the chain's days.
    strays = F.col("squares") - 2 * units * F.col("in_step") + units * units * sum((n / everything) ** 2 for n in chain.values())
    noise = strays * loaded / max(loaded - 1, 1)
    known = skus.agg(F.avg(units).alias("mean"), F.var_pop(units).alias("spread"), F.avg(noise).alias("noise")).first()
    real = max(1 - known.noise / known.spread, 0.0) if known.spread and loaded > 1 else 1.0
    forecast = (F.lit(known.mean or 0.0) * (1 - real) + units * real) * _days_ahead(chain, first_day, days)
    return skus.select("sku_id", "units_before", F.greatest(forecast, F.lit(0.0)).alias("forecast_units"))


def _days_ahead(chain: dict[dt.date, int], first_day: dt.date, days: int) -> float:
    """Expected sales of the days ahead as a multiple of those of the loaded days, by weekday."""
    average = sum(chain.values()) / max(len(chain), 1)
    if average <= 0:
        return days / max(len(chain), 1)
    by_weekday: dict[int, list[int]] = {}
    for day, units in chain.items():
        by_weekday.setdefault(day.weekday(), []).append(units)
    usual = lambda day: sum(got) / len(got) if (got := by_weekday.get(day.weekday())) else average
    return max(sum(usual(first_day + dt.timedelta(i)) for i in range(days)), 0.0) / sum(chain.values())


def with_cost_at_sale(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Add ``cost_at_sale``: the SKU's newest cost price not younger than the sale, NULL if there is none.

    Each price becomes an interval that ends where the next one starts, so a line
    meets one row at most.
    """
    following = F.lead("updated_at").over(Window.partitionBy("sku_id").orderBy("updated_at"))
    prices = costs.dropDuplicates(["sku_id", "updated_at"]).select(
        F.col("sku_id").alias("_sku"), F.col("cost_price").alias("cost_at_sale"), F.col("updated_at").alias("_from"), following.alias("_until")
    )
    sold = F.col("datetime")
    in_force = (F.col("sku_id") == F.col("_sku")) & (sold >= F.col("_from")) & (F.col("_until").isNull() | (sold < F.col("_until")))
    return lines.join(maybe_broadcast(prices, bound=costs), in_force, "left").drop("_sku", "_from", "_until")


def profit_at_sale_cost(staging: DataFrame, promotions: DataFrame, costs: DataFrame, rates: DataFrame) -> DataFrame:
    """Per day and brand, profit at the latest cost against profit at the cost in force at the sale.

    Only lines with both profits known are summed; ``no_cost_at_sale`` counts
    those that lack the second.
    """

    def profit(cost_price: Column) -> Column:
        return stored_measures(exact_measures(line_measures()["revenue"], F.col("quantity"), cost_price, F.col("compensation_percent")))["profit"]

    priced = with_cost_at_sale(with_prices(first_arrivals(staging), promotions, costs, rates), costs)
    both = priced.select(
        sale_date().alias("sale_date"), "brand", profit(F.col("cost_price")).alias("latest"), profit(F.col("cost_at_sale")).alias("sale")
    )
    known = F.col("latest").isNotNull() & F.col("sale").isNotNull()
    total = lambda c: F.sum(F.when(known, c)).cast("decimal(38,2)")
    return both.groupBy("sale_date", "brand").agg(
        F.count_if(known).alias("lines"),
        total(F.col("latest")).alias("latest_profit"),
        total(F.col("sale")).alias("sale_profit"),
        total(F.col("latest") - F.col("sale")).alias("difference"),
        F.count_if(F.col("latest").isNotNull() & F.col("sale").isNull()).alias("no_cost_at_sale"),
    )
