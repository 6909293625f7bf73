"""Enrichment: staged lines to priced fact rows.

Each function takes and returns DataFrames and performs no I/O, so the same
code serves batch loads, previews and streaming micro-batches.

Plan shape for one run date: a partition-pruned scan of the day's staged
lines, one shuffle on (receipt_id, sku_id) to keep each key's first arrival
(with a map-side group limit, so a hot key shrinks before the shuffle), then
broadcast lookups of promotions, latest costs and compensation rates whose
size is counted first, and an anti join against the fact history that scans
only its two key columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import margin, one_hundredth, zero_money
from tillroll.operators.joins import anti_join_history, lookup_join, maybe_broadcast
from tillroll.schemas import ARRIVAL_ORDER, FACT_COLUMNS, LINE_KEY


def as_date(run_date: dt.date | str) -> dt.date:
    return run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(run_date)


def day_bounds(run_date: dt.date | str) -> tuple[Column, Column]:
    """[start, end) of the run date as TIMESTAMP_NTZ literals."""
    day = as_date(run_date)
    start = dt.datetime.combine(day, dt.time())
    return F.lit(start), F.lit(start + dt.timedelta(days=1))


def sale_date(c: str | Column = "datetime") -> Column:
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def lines_on_day(staging: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Staged lines whose sale time falls on ``run_date``, unchanged.

    A range on the raw timestamp reaches the Parquet scan as pushed filters,
    and a staging table partitioned by sale date is pruned to one partition.
    """
    start, end = day_bounds(run_date)
    return staging.where((F.col("datetime") >= start) & (F.col("datetime") < end))


def first_arrivals(lines: DataFrame, key: tuple[str, ...] = LINE_KEY) -> DataFrame:
    """One row per key: the first in arrival order. Quantities are never summed.

    ``row_number() == 1`` is planned with a partial group limit before the
    shuffle, so a key repeated many times in one task ships one row.
    """
    order = Window.partitionBy(*key).orderBy(*[F.col(c).asc() for c in ARRIVAL_ORDER])
    return lines.withColumn("_arrival_rank", F.row_number().over(order)).where(
        F.col("_arrival_rank") == 1
    ).drop("_arrival_rank")


def new_lines(
    staging: DataFrame, facts: DataFrame, run_date: dt.date | str
) -> DataFrame:
    """The run date's first-arrival lines whose key is not a fact on any date."""
    day = lines_on_day(staging, run_date)
    return anti_join_history(
        first_arrivals(day), facts, LINE_KEY, candidate_keys=day.select(*LINE_KEY)
    )


def latest_cost(costs: DataFrame) -> DataFrame:
    """Each SKU's newest cost row. A NULL price on the newest row stays NULL.

    ``max_by`` runs as a hash aggregate with a map-side partial step.
    """
    return costs.groupBy("sku_id").agg(
        F.max_by("cost_price", "updated_at").alias("cost_price"),
        F.max("updated_at").alias("updated_at"),
    )


def unique_promotions(promotions: DataFrame) -> DataFrame:
    """Promotion rows that can match: ids and bounds present. Copies collapse."""
    return promotions.where(
        F.col("promotion_id").isNotNull()
        & F.col("sku_id").isNotNull()
        & F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("start_date") <= F.col("end_date"))
    ).dropDuplicates(["promotion_id", "sku_id", "start_date", "end_date"])


def with_active_promotion(lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add ``promo_discount``: the discount of the promotion active at sale time.

    The interval test sits in the join condition, so the plan stays an
    equi-join on (promotion_id, sku_id) with a residual range filter.
    """
    promos = unique_promotions(promotions).select(
        F.col("promotion_id").alias("_p_id"),
        F.col("sku_id").alias("_p_sku"),
        F.col("discount_value").alias("promo_discount"),
        F.col("start_date").alias("_p_start"),
        F.col("end_date").alias("_p_end"),
    )
    promos = maybe_broadcast(promos, bound=promotions)
    cond = (
        (lines["promotion_id"] == promos["_p_id"])
        & (lines["sku_id"] == promos["_p_sku"])
        & (lines["datetime"] >= promos["_p_start"])
        & (lines["datetime"] <= promos["_p_end"])
    )
    return lines.join(promos, cond, "left").drop("_p_id", "_p_sku", "_p_start", "_p_end")


def with_effective_discount(lines: DataFrame) -> DataFrame:
    """Add ``effective_discount`` and ``discount_source`` (line, promotion, none).

    The line's own discount wins, an explicit 0.00 included; then the active
    promotion's; then zero. The discount is per unit and is not capped.
    """
    return lines.withColumn(
        "discount_source",
        F.when(F.col("discount").isNotNull(), F.lit("line"))
        .when(F.col("promo_discount").isNotNull(), F.lit("promotion"))
        .otherwise(F.lit("none")),
    ).withColumn(
        "effective_discount",
        F.coalesce(F.col("discount"), F.col("promo_discount"), zero_money()).cast("decimal(10,2)"),
    )


def with_cost_and_rate(lines: DataFrame, costs: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the SKU's latest ``cost_price`` and its ``compensation_percent``."""
    newest = latest_cost(costs).select("sku_id", "cost_price")
    rate = rates.where(F.col("sku_id").isNotNull()).dropDuplicates(["sku_id"]).select(
        "sku_id", "compensation_percent"
    )
    out = lookup_join(lines, newest, ["sku_id"], "left", bound=costs)
    return lookup_join(out, rate, ["sku_id"], "left", bound=rates)


def exact_measures(revenue: Column, quantity: Column, cost_price: Column, compensation_percent: Column) -> dict[str, Column]:
    """Line measures at full width, unrounded but for the margin.

    cost = cost_price * quantity; compensation = compensation_percent / 100 * cost;
    profit = revenue - cost + compensation; margin = profit / revenue, or 0
    when revenue is 0. A NULL term gives NULL.
    """
    cost = cost_price * quantity
    compensation = compensation_percent * one_hundredth() * cost
    profit = revenue - cost + compensation
    return {
        "revenue": revenue,
        "cost": cost,
        "compensation": compensation,
        "profit": profit,
        "profit_margin": margin(profit, revenue),
    }


def stored_measures(exact: dict[str, Column]) -> dict[str, Column]:
    """The measures in their stored types, each rounded once half away from zero.

    An amount too large for its column is an error; such a margin becomes NULL.
    """
    amounts = {name: exact[name].cast("decimal(10,2)") for name in exact if name != "profit_margin"}
    return amounts | {"profit_margin": exact["profit_margin"].try_cast("decimal(5,2)")}


def misfits(exact: dict[str, Column]) -> Column:
    """The names of the measures that are known but, rounded, too large for their columns."""
    width = lambda name: "decimal(5,2)" if name == "profit_margin" else "decimal(10,2)"
    return F.array_compact(
        F.array(*[F.when(c.isNotNull() & c.try_cast(width(name)).isNull(), F.lit(name)) for name, c in exact.items()])
    )


def line_measures() -> dict[str, Column]:
    """The exact measures of lines that have their effective discount, cost price and compensation rate."""
    revenue = (F.col("price") - F.col("effective_discount")) * F.col("quantity")
    return exact_measures(revenue, F.col("quantity"), F.col("cost_price"), F.col("compensation_percent"))


def with_measures(priced: DataFrame) -> DataFrame:
    """Priced lines with all measures in their stored types.

    The exact amounts are columns of their own first, so that the margin, which
    reads them many times, doesn't compute them anew each time.
    """
    exact = {name: F.col(f"_{name}") for name in ("revenue", "cost", "compensation", "profit")}
    amounts = {f"_{name}": c for name, c in line_measures().items() if name in exact}
    measures = exact | {"profit_margin": margin(exact["profit"], exact["revenue"])}
    return priced.withColumns(amounts).withColumns(stored_measures(measures)).drop(*amounts)


def with_prices(lines: DataFrame, promotions: DataFrame, costs: DataFrame, rates: DataFrame) -> DataFrame:
    """Lines with promotion, effective discount, cost price and compensation rate."""
    return with_cost_and_rate(with_effective_discount(with_active_promotion(lines, promotions)), costs, rates)


def priced_lines(
    lines: DataFrame,
    promotions: DataFrame,
    costs: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Lines with promotion, effective discount, cost, rate and all measures."""
    return with_measures(with_prices(lines, promotions, costs, rates))


def unloadable_lines(lines: DataFrame, promotions: DataFrame, costs: DataFrame, rates: DataFrame) -> DataFrame:
    """Lines with a measure too large for its fact column: which, the exact revenue and the margin."""
    exact = line_measures()
    ratio = exact["profit"].cast("double") / F.nullif(exact["revenue"], F.lit(0)).cast("double")
    measured = with_prices(lines, promotions, costs, rates).select(
        *lines.columns,
        misfits(exact).alias("misfits"),
        exact["revenue"].cast("decimal(38,2)").alias("revenue"),
        F.when(exact["revenue"] == 0, F.lit(0.0)).otherwise(ratio).alias("profit_margin"),
    )
    return measured.where(F.size("misfits") > 0)


def to_fact_rows(priced: DataFrame, run_date: dt.date | str | None = None) -> DataFrame:
    """Project priced lines onto the fact table's columns."""
    date_id = F.lit(as_date(run_date)) if run_date is not None else sale_date("datetime")
    return priced.select(
        "receipt_id",
        "store_id",
        date_id.alias("date_id"),
        "sku_id",
        "brand",
        "quantity",
        "price",
        F.col("effective_discount").alias("discount"),
        "cost_price",
        "compensation_percent",
        "revenue",
        "cost",
        "compensation",
        "profit",
        "profit_margin",
    ).select(*FACT_COLUMNS)


def enrich_sales(
    staging: DataFrame,
    promotions: DataFrame,
    costs: DataFrame,
    rates: DataFrame,
    facts: DataFrame,
    run_date: dt.date | str,
) -> DataFrame:
    """The run date's new fact rows: new lines, priced, in fact-table columns."""
    lines = new_lines(staging, facts, run_date)
    return to_fact_rows(priced_lines(lines, promotions, costs, rates), run_date)
