"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Each source is cut into blocks of documents by a hash. The mix takes whole
blocks until a source's target is met; the exact number of blocks per source is
then split down a tree of output shards, each split a multivariate
hypergeometric draw, so every shard is a random sample of the mix and no block
is lost or drawn twice. Shards are shuffled on their own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read

WORD = r"[^\x20\x09-\x0D]+"
BLOCKS = 1024


def source_targets(sizes: dict, weights=(5, 2, 1), total_share: float = 1.5, most: float = 2.0) -> dict:
    """Words to take per source: shares by weight, capped, with the excess reshared."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, targets, open_ = total_share * sum(sizes.values()), {}, set(order)
    while open_:
        scale = left / sum(weight[s] for s in open_)
        full = [s for s in order if s in open_ and scale * weight[s] > most * sizes[s]]
        for s in full or list(open_):
            targets[s] = most * sizes[s] if full else scale * weight[s]
            left -= targets[s]
            open_.discard(s)
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Deal block quotas per source to shards of equal size, halving the shards each time."""
    if shards == 1:
        return [quotas]
    half = shards // 2
    left = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return split_quotas(left, half, rng) + split_quotas(quotas - left, shards - half, rng)


def draw_blocks(sizes: dict, targets: dict, shards: int, seed: int) -> list[tuple]:
    """(source, block, shards that receive it) from words per (source, block).

    A source's blocks come in permuted order: all of them once per whole pass,
    then those that still fit under the rest of the target.
    """
    rng = np.random.default_rng(seed)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    drawn = []
    for name in names:
        blocks = [b for b in sorted(sizes[name]) if sizes[name][b]]
        whole = sum(sizes[name].values())
        passes, room = divmod(targets[name], whole) if whole else (0, 0)
        order = [blocks[i] for i in rng.permutation(len(blocks))]
        extra = []
        for block in order:
            if sizes[name][block] <= room:
                extra.append(block)
                room -= sizes[name][block]
        again = [blocks[i] for i in rng.permutation(len(blocks))]
        drawn.append(again * int(passes) + extra)
    quotas = split_quotas(np.array([len(d) for d in drawn], dtype=np.int64), shards, rng) if drawn else []
    taken: dict = {}
    at = [0] * len(names)
    for shard, quota in enumerate(quotas):
        for i, n in enumerate(quota):
            for block in drawn[i][at[i] : at[i] + n]:
                taken.setdefault((names[i], block), []).append(shard)
            at[i] += n
    return [(s, b, to) for (s, b), to in taken.items()]


def plan_mix(docs: DataFrame, words_per_shard: int = 50_000_000, seed: int = 7) -> DataFrame:
    """``docs`` with _size, _source_size, _target and _shards (one entry per copy taken).

    The driver sees one word count per source and block (``BLOCKS`` a source),
    never documents. NULL texts have size 0; a NULL source is a source of its
    own. Reruns give the same mix.
    """
    spark = docs.sparkSession
    sized = docs.withColumn("_size", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")).withColumn(
        "_block", F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int")
    )
    sizes: dict = {}
    for source, block, words in sized.groupBy("source", "_block").agg(F.sum("_size")).collect():
        sizes.setdefault(source, {})[block] = words
    totals = {s: sum(b.values()) for s, b in sizes.items()}
    targets = source_targets(totals)
    shards = max(1, round(sum(targets.values()) / words_per_shard))
    taken = {(s, b): to for s, b, to in draw_blocks(sizes, targets, shards, seed)}
    rows = [(s, b, totals[s], float(targets[s]), taken.get((s, b), [])) for s in sizes for b in sizes[s]]
    plan = spark.createDataFrame(rows, "_from string, _part int, _source_size long, _target double, _shards array<int>")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("_from")) & (F.col("_block") == F.col("_part")), "left").drop("_from", "_part", "_block")


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: one row per copy taken, with its ``shard``, shuffled in each shard."""
    planned = plan_mix(docs, **options)
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "shard"]
    copies = planned.select(*columns, F.posexplode("_shards").alias("_copy", "shard"))
    return copies.repartition("shard", F.pmod(F.xxhash64("doc_id", "_copy"), F.lit(16))).sortWithinPartitions("shard", F.xxhash64("_copy", "doc_id")).drop("_copy")


def words_taken(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's target."""
    planned = plan_mix(read(spark, folder, "documents").select("doc_id", "source", "text"))
    return planned.select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        (F.col("_size") * F.size("_shards")).alias("taken"),
    )
