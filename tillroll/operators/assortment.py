"""Reports on stores, brands and promotions over the fact history.

Each reads the facts once and groups them before anything is compared, so no
fact is paired with other facts or repeated per promotion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import margin, ratio_half_away
from tillroll.operators.enrich import first_arrivals, sale_date
from tillroll.operators.joins import maybe_broadcast
from tillroll.schemas import LINE_KEY, STAGING_COLUMNS
from tillroll.session import checkpoint_dir


def brand_affinity(facts: DataFrame) -> DataFrame:
    """How often two brands are in one basket (receipt), and the lift over chance.

    A basket becomes its sorted distinct brands after an empty mark. Pairs of the
    mark with itself count all baskets, those with a brand the brand's baskets,
    so one pass over the facts counts everything.
    """
    checkpoint_dir(facts.sparkSession)
    mark = F.array(F.lit(None).cast("string"))
    baskets = facts.groupBy("receipt_id").agg(F.concat(mark, F.sort_array(F.collect_set("brand"))).alias("held"))
    pairs = F.flatten(
        F.transform(
            "held",
            lambda a, i: F.transform(F.slice("held", F.when(i == 0, 1).otherwise(i + 2), F.size("held")), lambda b: F.struct(a.alias("brand_a"), b.alias("brand_b"))),
        )
    )
    counts = baskets.select(F.inline(pairs)).groupBy("brand_a", "brand_b").agg(F.count("*").alias("baskets")).checkpoint()
    total = counts.where("brand_b is null").select("baskets").first()
    single = counts.where("brand_a is null and brand_b is not null")
    out = counts.where("brand_a is not null")
    for side in ("a", "b"):
        ones = single.select(F.col("brand_b").alias(f"brand_{side}"), F.col("baskets").alias(f"baskets_{side}"))
        out = out.join(maybe_broadcast(ones), f"brand_{side}")
    lift = F.col("baskets").cast("double") * (total[0] if total else 0) / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return out.select("brand_a", "brand_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


def store_feed_gaps(facts: DataFrame, staging: DataFrame, run_date: dt.date) -> DataFrame:
    """Runs of days on which a trading store has no facts, with the lines that wait in staging for them.

    A gap lies between two neighbouring days with facts, or the last one and the
    run date; no calendar of stores and days is built.
    """
    days = facts.where(F.col("date_id") < F.lit(run_date)).select("store_id", "date_id").distinct()
    following = F.lead("date_id", 1).over(Window.partitionBy("store_id").orderBy("date_id"))
    gaps = (
        days.withColumn("next_day", F.coalesce(following, F.lit(run_date)))
        .where(F.datediff("next_day", "date_id") > 1)
        .select("store_id", F.date_add("date_id", 1).alias("first_day"), F.date_sub("next_day", 1).alias("last_day"))
    )
    waiting = staging.groupBy(F.col("store_id").alias("_store"), sale_date().alias("_day")).agg(F.count("*").alias("n"))
    inside = (F.col("store_id") == F.col("_store")) & F.col("_day").between(F.col("first_day"), F.col("last_day"))
    return (
        gaps.join(waiting, inside, "left")
        .groupBy("store_id", "first_day", "last_day")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("staged_lines"))
        .select("store_id", "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).cast("long").alias("days"), "staged_lines")
    )


def promotion_effect(facts: DataFrame, promotions: DataFrame) -> DataFrame:
    """Units and revenue per day of each promotion's SKUs, inside its interval and on their other days.

    A SKU's daily totals and the ends of its promotions are put in one order, in
    which running totals are taken; what was sold inside an interval is the
    difference of the totals at its ends.
    """
    calendar = sorted(r.date_id for r in facts.select("date_id").distinct().collect())
    valid = promotions.where("start_date <= end_date").select(
        "promotion_id", "sku_id", F.to_date("start_date").alias("first"), F.to_date("end_date").alias("last")
    )
    zero = [F.lit(0).cast("long").alias("units"), F.lit(0).cast("decimal(38,2)").alias("revenue")]
    none = [F.lit(None).cast("string").alias("promotion_id"), F.lit(0).alias("sign")]
    # Within a day: starts of intervals, then the day's sales, then ends of intervals.
    sold = facts.groupBy("sku_id", F.col("date_id").alias("day")).agg(
        F.sum("quantity").cast("long").alias("units"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")
    ).select("sku_id", "day", F.lit(1).alias("step"), "units", "revenue", *none)
    starts = valid.select("sku_id", F.col("first").alias("day"), F.lit(0).alias("step"), *zero, "promotion_id", F.lit(-1).alias("sign"))
    ends = valid.select("sku_id", F.col("last").alias("day"), F.lit(2).alias("step"), *zero, "promotion_id", F.lit(1).alias("sign"))
    of_sku = Window.partitionBy("sku_id")
    so_far = of_sku.orderBy("day", "step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = sold.union(starts).union(ends).select(
        "promotion_id", "sign", *[F.sum(c).over(w).alias(f"{c}_{name}") for c in ("units", "revenue") for w, name in ((so_far, "so_far"), (of_sku, "ever"))]
    )
    sums = [
        total
        for c in ("units", "revenue")
        for total in (
            F.sum(F.col("sign") * F.col(f"{c}_so_far")).alias(f"{c}_inside"),
            F.sum(F.when(F.col("sign") == 1, F.col(f"{c}_ever"))).alias(f"{c}_ever"),
        )
    ]
    sales = running.where("sign <> 0").groupBy("promotion_id").agg(*sums)
    inside = F.size(F.filter(F.lit(calendar).cast("array<date>"), lambda d: d.between(F.col("first"), F.col("last"))))
    days = valid.groupBy("promotion_id").agg(F.count("*").alias("skus"), F.sum(inside).alias("days_inside")).withColumn(
        "days_outside", F.col("skus") * len(calendar) - F.col("days_inside")
    )
    per_day = lambda amount, side: F.when(F.col(f"days_{side}") > 0, amount.cast("double") / F.col(f"days_{side}"))
    return days.join(sales, "promotion_id").select(
        "promotion_id", "skus", "days_inside", "days_outside",
        *[
            per_day(amount, side).alias(f"{c}_per_day_{side}")
            for c in ("units", "revenue")
            for side, amount in (("inside", F.col(f"{c}_inside")), ("outside", F.col(f"{c}_ever") - F.col(f"{c}_inside")))
        ],
    )


def store_margin_ranking(facts: DataFrame) -> DataFrame:
    """Each day's stores ranked by margin, with every brand's part in a store's gap to the chain.

    Totals per brand are gathered in their store's row and summed again over the
    day. All ratios are exact until they are rounded, once.
    """
    brands = facts.groupBy("date_id", "store_id", "brand").agg(F.sum("profit").alias("p"), F.sum("revenue").alias("r"))
    stores = brands.groupBy("date_id", "store_id").agg(
        F.sum("p").cast("decimal(20,2)").alias("store_p"), F.sum("r").cast("decimal(20,2)").alias("store_r"), F.collect_list(F.struct("brand", "p", "r")).alias("brands")
    )
    day = Window.partitionBy("date_id")
    stores = stores.withColumns({f"chain_{c}": F.sum(f"store_{c}").over(day).cast("decimal(20,2)") for c in "pr"})
    stores = stores.withColumns({f"{level}_margin": margin(F.col(f"{level}_p"), F.col(f"{level}_r"), 4).cast("decimal(20,4)") for level in ("store", "chain")})
    ranked = stores.withColumn("store_rank", F.rank().over(day.orderBy(F.desc_nulls_last("store_margin"))).cast("long"))
    p, r = F.coalesce(F.col("b.p"), F.lit(0)).cast("decimal(18,2)"), F.col("b.r").cast("decimal(18,2)")
    chain_p, chain_r = (F.when(F.col("chain_r") == 0, even).otherwise(F.col(c)) for c, even in (("chain_p", F.lit(0)), ("chain_r", F.lit(1))))
    wide = lambda c: c.cast("decimal(20,2)")
    gap, whole = p * wide(chain_r) - wide(chain_p) * r, wide(chain_r) * F.col("store_r")
    effect = F.when(F.col("store_margin").isNotNull() & F.col("chain_margin").isNotNull(), ratio_half_away(gap, whole, 4))
    return ranked.withColumn("b", F.explode("brands")).select(
        "date_id", "store_id", "b.brand", "store_rank", "store_margin", "chain_margin", effect.cast("decimal(20,4)").alias("brand_effect")
    )


def late_lines(staging: DataFrame, facts: DataFrame, run_date: dt.date) -> DataFrame:
    """First arrivals of staged keys that no load will pick up, since their day is closed.

    One scan of the facts keeps, per day, the keys whose hash is staged and one
    empty mark for all others: both the closed days and the keys already loaded.
    """
    checkpoint_dir(facts.sparkSession)
    lines = staging.withColumn("sale_date", sale_date()).where(F.col("sale_date") < F.lit(run_date))
    hashes = lines.select(F.xxhash64(*LINE_KEY).alias("_hash")).distinct().withColumn("_staged", F.lit(True))
    marked = facts.withColumn("_hash", F.xxhash64(*LINE_KEY)).join(maybe_broadcast(hashes, bound=lines), "_hash", "left")
    seen = marked.select("date_id", *[F.when(F.col("_staged"), F.col(c)).alias(c) for c in LINE_KEY]).distinct().checkpoint()
    closed = seen.select(F.col("date_id").alias("sale_date")).distinct()
    late = lines.join(maybe_broadcast(closed), "sale_date", "left_semi").join(seen.select(*LINE_KEY), list(LINE_KEY), "left_anti")
    return first_arrivals(late).select(*LINE_KEY, "sale_date", *[c for c in STAGING_COLUMNS if c not in (*LINE_KEY, "ingest_seq", "source_partition", "item_pos")])
