"""Filling in what stored facts lacked when they were loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.enrich import exact_measures, stored_measures
from tillroll.operators.joins import lookup_join
from tillroll.schemas import FACT_COLUMNS


def filled_facts(facts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """All facts, those that lack a delivered cost or rate with it and new measures; ``filled`` marks them.

    Stored values stay, since loaded facts are never repriced, and so does revenue.
    A margin that does not fit its column becomes NULL.
    """
    delivered = deliveries.where(F.col("sku_id").isNotNull()).groupBy("sku_id").agg(
        F.min("cost_price").alias("_cost"), F.min("compensation_percent").alias("_rate")
    )
    missing = lambda have, got: F.col(have).isNull() & F.col(got).isNotNull()
    rows = lookup_join(facts, delivered, ["sku_id"], "left", bound=deliveries).select(
        *[c for c in FACT_COLUMNS if c not in ("cost_price", "compensation_percent")],
        F.coalesce("cost_price", "_cost").alias("cost_price"),
        F.coalesce("compensation_percent", "_rate").alias("compensation_percent"),
        (missing("cost_price", "_cost") | missing("compensation_percent", "_rate")).alias("filled"),
    )
    exact = exact_measures(*map(F.col, ("revenue", "quantity", "cost_price", "compensation_percent")))
    fresh = {name: F.when(F.col("filled"), c).otherwise(F.col(name)) for name, c in stored_measures(exact).items() if name != "revenue"}
    return rows.withColumns(fresh).select(*FACT_COLUMNS, "filled")
