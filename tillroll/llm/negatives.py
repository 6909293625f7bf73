"""Hard negatives: close rows of another label, found by a multiway hyperplane tree.

Rows belong to the nearest of several split points, and every split point keeps
the range of its distances to each sibling's rows. A search asks for scores in a
window, which is a ring of distances around the anchor; siblings whose ranges
can't meet the ring are left out, and the leaves that remain are compared exactly.

The top level of the tree deals the rows to cells over the whole cluster; each
task builds the levels below for the rows it has. Scores are inner products. One
more coordinate gives all rows the same length, so that equal scores are equal
distances from an anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir

#: Rows that serve as the first split points and give every search its first bound.
GUIDES = 4096
MOST_CELLS = 64
CELL_ROWS = 8192
CELL_SEARCHES = 4096
SPLITS = 8
LEAF_ROWS = 512
SCALE = 256


class Top(NamedTuple):
    """The top level of the tree: guides, of which the first ``cells`` are the split points."""

    width: int
    length: float
    guides: np.ndarray
    guide_ids: np.ndarray
    guide_labels: np.ndarray
    cells: int


def whole(vectors: pd.Series, width: int) -> np.ndarray:
    """Components as whole numbers, floor(256 x), with a last column of zeros; short vectors end in zeros."""
    out = np.zeros((len(vectors), width + 1))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return np.floor(SCALE * out)


def lifted(vectors: pd.Series, top: Top) -> np.ndarray:
    """Whole components, and in the last column what the row lacks to the common length."""
    out = whole(vectors, top.width)
    out[:, -1] = np.sqrt(np.maximum(top.length - (out * out).sum(axis=1), 0))
    return out


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def ranges(to_splits: np.ndarray, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest distance of each split point (rows) to the rows of each cell (columns)."""
    size = to_splits.shape[1]
    low, high = np.full((size, size), np.inf), np.full((size, size), -np.inf)
    for j in np.unique(cell):
        low[:, j], high[:, j] = to_splits[cell == j].min(axis=0), to_splits[cell == j].max(axis=0)
    return low, high


def may_hold(to_splits: np.ndarray, ring: tuple[np.ndarray, np.ndarray], low: np.ndarray, high: np.ndarray, slack: float) -> np.ndarray:
    """Which cells (columns) can hold rows inside each search's ring, by every split point's ranges."""
    near, far = ring[0][:, None] - slack, ring[1][:, None] + slack
    open_ = np.ones((len(to_splits), low.shape[1]), dtype=bool)
    for i in range(len(low)):
        d = to_splits[:, i : i + 1]
        open_ &= (low[i] - d <= far) & (d - high[i] <= far) & (d + high[i] >= near)
    return open_


def rings(anchors: np.ndarray, low: np.ndarray, high: np.ndarray, length: float) -> tuple[np.ndarray, np.ndarray]:
    """The distances from each anchor between which scores from ``low`` to ``high`` lie."""
    both = (anchors * anchors).sum(axis=1) + length
    return np.sqrt(np.maximum(both - 2 * high, 0)), np.sqrt(np.maximum(both - 2 * low, 0))


def search(searches: pd.DataFrame, rows: pd.DataFrame, top: Top, same_label: bool, best: int) -> pd.DataFrame:
    """The ``best`` rows in every search's window, found in a tree over these rows."""
    x, ids, labels = lifted(rows["embedding"], top), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    anchors = whole(searches["embedding"], top.width)
    own, wanted = searches["anchor_id"].to_numpy(), searches["label"].to_numpy()
    low, high = searches["low"].to_numpy().copy(), searches["high"].to_numpy()
    slack = 1e-3 + 1e-6 * top.length**0.5
    who, which = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    score = np.zeros(0)

    stack = [(np.arange(len(x)), np.arange(len(anchors)))]
    while stack:
        subset, asked = stack.pop()
        if len(subset) > LEAF_ROWS:
            splits = x[subset[:: len(subset) // SPLITS][:SPLITS]]
            to_splits = distances(x[subset], splits)
            cell = to_splits.argmin(axis=1)
            if (cell != cell[0]).any():
                rings_ = rings(anchors[asked], low[asked], high[asked], top.length)
                open_ = may_hold(distances(anchors[asked], splits), rings_, *ranges(to_splits, cell), slack)
                stack += [(subset[cell == j], asked[open_[:, j]]) for j in np.unique(cell) if open_[:, j].any()]
                continue
            stack.append((subset[LEAF_ROWS:], asked))
            subset = subset[:LEAF_ROWS]
        products = anchors[asked] @ x[subset].T
        fits = (products >= low[asked, None]) & (products <= high[asked, None]) & (own[asked, None] != ids[subset])
        fits &= (wanted[asked, None] == labels[subset]) == same_label
        q, r = np.nonzero(fits)
        who, which, score = np.append(who, asked[q]), np.append(which, subset[r]), np.append(score, products[q, r])
        order = np.lexsort((ids[which], -score, who))
        who, which, score = who[order], which[order], score[order]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        low[who[place == best - 1]] = score[place == best - 1]
        who, which, score = who[place < best], which[place < best], score[place < best]
    out = searches.iloc[who][["anchor_id", "positive_id", "positive_score"]].reset_index(drop=True)
    return out.assign(vec_id=ids[which], score=score.astype(np.int64))


def _top_level(rows: DataFrame) -> Top:
    """Guides drawn by the hash of their ids, and the common length of all rows."""
    upper = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.abs(x) * SCALE + 1, F.lit(2)))
    n, width, length = rows.agg(F.count("*"), F.max(F.size("embedding")), F.max(upper)).first()
    if n and length >= 2**53:
        raise ValueError("vectors are too long for exact inner products")
    guides = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(GUIDES).toPandas()
    top = Top(width or 0, length or 0.0, np.zeros((0, 0)), guides["vec_id"].to_numpy(), guides["label"].to_numpy(), min(MOST_CELLS, GUIDES, -(-n // CELL_ROWS)))
    return top._replace(guides=lifted(guides["embedding"], top))


def _placed(rows: DataFrame, top: Top) -> DataFrame:
    """Rows with the cell of their nearest split point."""

    def place(batches):
        for batch in batches:
            if len(batch):
                yield batch.assign(cell=distances(lifted(batch["embedding"], top), top.guides[: top.cells]).argmin(axis=1))

    return rows.mapInPandas(place, f"{_columns(rows)}, cell int").checkpoint()


def _columns(rows: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)


def _cell_ranges(placed: DataFrame, top: Top) -> tuple[np.ndarray, np.ndarray]:
    def measure(batches):
        for batch in batches:
            if len(batch):
                low, high = ranges(distances(lifted(batch["embedding"], top), top.guides[: top.cells]), batch["cell"].to_numpy())
                split, cell = np.nonzero(low <= high)
                yield pd.DataFrame({"split": split, "cell": cell, "low": low[split, cell], "high": high[split, cell]})

    low, high = np.full((top.cells, top.cells), np.inf), np.full((top.cells, top.cells), -np.inf)
    found = placed.mapInPandas(measure, "split int, cell int, low double, high double")
    for split, cell, least, most in found.groupBy("split", "cell").agg(F.min("low"), F.max("high")).collect():
        low[split, cell], high[split, cell] = least, most
    return low, high


def _nearest(placed: DataFrame, cells: tuple[np.ndarray, np.ndarray], top: Top, searches: DataFrame, same_label: bool, best: int) -> DataFrame:
    """The ``best`` rows for every search over all cells, with their ``place`` from 1."""

    def route(batches):
        for batch in batches:
            anchors = whole(batch["embedding"], top.width)
            low, high = batch["low"].to_numpy().copy(), batch["high"].to_numpy()
            products = anchors @ top.guides.T
            fits = (products >= low[:, None]) & (products <= high[:, None]) & (batch["anchor_id"].to_numpy()[:, None] != top.guide_ids)
            fits &= (batch["label"].to_numpy()[:, None] == top.guide_labels) == same_label
            if len(top.guides) >= best:
                low = np.maximum(low, np.partition(np.where(fits, products, -np.inf), -best, axis=1)[:, -best])
            ring = rings(anchors, low, high, top.length)
            to_splits = distances(anchors, top.guides[: top.cells])
            who, cell = np.nonzero(may_hold(to_splits, ring, *cells, 1e-3 + 1e-6 * top.length**0.5))
            yield batch.assign(low=low).iloc[who].assign(cell=cell)

    def compare(searches: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return search(searches, rows, top, same_label, best)

    routed = searches.mapInPandas(route, f"{_columns(searches)}, cell int").checkpoint()
    shards, blocks = [0] * top.cells, [0] * top.cells
    for numbers, table, size in ((shards, placed, CELL_ROWS), (blocks, routed, CELL_SEARCHES)):
        for cell, n in table.groupBy("cell").count().collect():
            numbers[cell] = -(-n // size)
    n_shards, n_blocks = F.get(F.lit(shards), "cell"), F.get(F.lit(blocks), "cell")
    key = ["cell", "shard", "block"]
    asked = routed.withColumn("block", F.pmod(F.xxhash64("anchor_id", "positive_id"), n_blocks).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), n_shards - 1))
    )
    rows = placed.where(n_blocks > 0).withColumn("shard", F.pmod(F.xxhash64("vec_id"), n_shards).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    schema = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    found = asked.groupBy(key).cogroup(rows.groupBy(key)).applyInPandas(compare, schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= best)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, embedding and label; ``anchors`` is a condition on them.
    An anchor's positives are the rows of its label with the highest scores; the
    negatives of each are the highest-scoring rows of other labels whose score is
    ``least`` to ``most`` percent of the positive's. Scores are exact inner
    products of components floor(256 x); ties go to the smaller vec_id.

    Rows without a vec_id, label or vector, or with a missing or non-finite
    component, take no part. Of rows that share a vec_id the smallest takes part.
    Shorter vectors count as ending in zeros. Vectors longer than 2**26 / 256 are an error.
    """
    checkpoint_dir(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & anchors.isNotNull())
    marked = F.struct("label", F.col("embedding").cast("array<double>").alias("embedding"), anchors.alias("is_anchor"))
    rows = usable.groupBy(F.col("vec_id").cast("long")).agg(F.min(marked).alias("own")).select("vec_id", "own.*").checkpoint()
    top = _top_level(rows)
    placed = _placed(rows, top)
    cells = _cell_ranges(placed, top)
    asked = placed.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "embedding")
    first = asked.select(
        "*", F.col("anchor_id").alias("positive_id"), F.lit(0).cast("long").alias("positive_score"),
        F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"),
    )
    found = _nearest(placed, cells, top, first, True, positives).where("score >= 0")
    windows = found.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    second = asked.join(windows, "anchor_id").select(
        "*", F.ceil(F.col("positive_score") * least / 100).cast("double").alias("low"), F.floor(F.col("positive_score") * most / 100).cast("double").alias("high")
    )
    return _nearest(placed, cells, top, second, False, negatives).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
