"""Helpers shared by the operators: table reads, salted joins and linked components."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir

SALTS = 32


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, also inside lambdas."""
    return F.transform(F.array(value), use)[0]


def _salt(spread_by: str) -> Column:
    return F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int")


def salts_taken(spread_by: str) -> Column:
    """Aggregate ``_salts`` for ``join_salted``: one bit for each salt that the rows of a group take."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _salt(spread_by))).alias("_salts")


def join_salted(rows: DataFrame, groups: DataFrame, key: str | list[str], spread_by: str) -> DataFrame:
    """Left join of many ``rows`` to one row per group, splitting hot keys.

    Each row takes one of ``SALTS`` salts from ``spread_by`` and each group is
    repeated once per salt, so a key that holds a third of all rows still
    spreads over many tasks. Groups with a column ``_salts`` (see
    ``salts_taken``) are repeated only for the salts in it, which spares small
    groups most copies. NULL keys match nothing.
    """
    keys = [key] if isinstance(key, str) else key
    salts = F.sequence(F.lit(0), F.lit(SALTS - 1))
    if "_salts" in groups.columns:
        salts = F.filter(salts, lambda salt: F.getbit("_salts", salt) == 1)
    salted = groups.withColumn("_salt", F.explode(salts)).drop("_salts")
    return rows.withColumn("_salt", _salt(spread_by)).join(salted, [*keys, "_salt"], "left").drop("_salt")


def merge_links(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of ``a[i]`` and ``b[i]`` in a root array; the smallest index is the root."""
    while True:
        ra, rb = parent[a], parent[b]
        open_ = ra != rb
        if not open_.any():
            return parent
        a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(parent, up := parent[parent]):
            parent = up


def components(links: DataFrame) -> DataFrame:
    """(node, component) for links (a, b): component is the smallest node reachable.

    Alternates two star steps until nothing changes: every node's larger, then
    smaller, neighbours are tied to its smallest one. Links never reach the
    driver; each round is checkpointed in the shared folder. Nodes without a
    link to another node are left out.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = small.union(low).distinct().checkpoint()
