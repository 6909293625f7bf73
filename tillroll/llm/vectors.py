"""Embedding near-duplicates by a PCA-ordered, tiled comparison.

Vectors are turned onto their principal axes, so the leading coordinates carry
most of each product. A tile multiplies those first and bounds what is left by
the norms of the remaining coordinates; pairs that can't reach the threshold
stop there, and the others are settled by the full cosine in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import components, join_salted, merge_links, read, salts_taken

TILE_ROWS = 8192
STEP = 1024
LEAD = 16


def _unit(column: pd.Series) -> np.ndarray:
    x = np.stack(column.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Axes by falling variance, from second moments summed over all vectors in Spark."""

    def moments(batches):
        total = None
        for batch in batches:
            if len(batch):
                x = _unit(batch["embedding"])
                total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    cells = vectors.select("embedding").mapInPandas(moments, "cell int, value double").groupBy("cell").agg(F.sum("value")).collect()
    size = int(len(cells) ** 0.5)
    matrix = np.zeros(size * size)
    for cell, value in cells:
        matrix[cell] = value
    return np.linalg.eigh(matrix.reshape(size, size))[1][:, ::-1] if size else np.zeros((0, 0))


def _bounds(x: np.ndarray, upto: int) -> np.ndarray:
    """Leading coordinates and the norm of the others; a product of two such rows is no less than the cosine."""
    return np.column_stack([x[:, :upto], np.linalg.norm(x[:, upto:], axis=1)]).astype(np.float32)


def compare(left: np.ndarray, right: np.ndarray, raw_left: np.ndarray, raw_right: np.ndarray, threshold: float):
    """Index pairs with cosine >= threshold, stopping early on leading coordinates.

    Only the first product covers all pairs. It is in single precision, whose
    error of about 1e-6 is well within the margin left to the threshold.
    """
    done = min(left.shape[1], LEAD)
    near = _bounds(left, done) @ _bounds(right, done).T >= threshold - 1e-5
    rows, cols = np.divmod(np.flatnonzero(near), len(right))
    part = np.einsum("ij,ij->i", left[rows, :done], right[cols, :done])
    while done < left.shape[1]:
        upto = min(left.shape[1], 2 * done)
        part = part + np.einsum("ij,ij->i", left[rows, done:upto], right[cols, done:upto])
        rest_left = np.linalg.norm(left[:, upto:], axis=1)
        rest_right = np.linalg.norm(right[:, upto:], axis=1)
        open_ = part + rest_left[rows] * rest_right[cols] >= threshold - 1e-9
        rows, cols, part = rows[open_], cols[open_], part[open_]
        done = upto
    exact = np.einsum("ij,ij->i", raw_left[rows], raw_right[cols]) >= threshold
    return rows[exact], cols[exact]


def near_duplicates(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector.

    Vectors that are NULL, zero or hold NULL or non-finite parts link with
    nothing; neither do vectors of different lengths. Equal vectors are grouped
    first and count as links of each other.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select("vec_id", "embedding")
    usable = F.coalesce(F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    good = rows.where(usable)
    classes = good.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), salts_taken("vec_id")).checkpoint()
    sizes = [r[0] for r in classes.select(F.size("embedding")).distinct().collect()]
    found = None
    for size in sizes:
        part = _tile_links(classes.where(F.size("embedding") == size), threshold)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = found.checkpoint()
    linked = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    groups = components(found.select("a", "b"))
    classes = (
        classes.join(linked, "node", "left").join(groups, "node", "left")
        .where("copies > 1 or links is not null")
        .select("embedding", "_salts", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "node").alias("component"))
    )
    # The join sorts by its keys in turn; a hash before the vectors leaves few of them to compare.
    hashed = lambda table: table.withColumn("hash", F.xxhash64("embedding"))
    rows = rows.withColumn("embedding", F.when(usable, F.col("embedding")))
    out = join_salted(hashed(rows), hashed(classes), ["hash", "embedding"], "vec_id")
    component = F.coalesce("component", "vec_id")
    return out.select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def _tile_links(classes: DataFrame, threshold: float) -> DataFrame:
    axes = principal_axes(classes)
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-6

    @F.pandas_udf("double")
    def lead(embedding: pd.Series) -> pd.Series:
        return pd.Series(_unit(embedding) @ axes[:, 0])

    n_tiles = -(-classes.count() // TILE_ROWS)
    cuts = classes.select(lead("embedding").alias("lead")).approxQuantile("lead", [i / n_tiles for i in range(1, n_tiles)], 0.01 / n_tiles) if n_tiles > 1 else []

    @F.pandas_udf("tile int, first int, last int")
    def place(embedding: pd.Series) -> pd.DataFrame:
        """The vector's tile, and the first and last of the tiles within reach."""
        at = _unit(embedding) @ axes[:, 0]
        tile, first, last = (np.searchsorted(cuts, x, side) for x, side in ((at, "right"), (at - reach, "left"), (at + reach, "right")))
        return pd.DataFrame({"tile": tile, "first": first, "last": last})

    def tiled(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node", ignore_index=True)
        raw = _unit(group["embedding"])
        x, tile, copies = raw @ axes, group["tile"].to_numpy(), group["copies"].to_numpy()
        same = group["low"].iat[0] == group["high"].iat[0]
        left, right = (np.arange(len(x)),) * 2 if same else (np.flatnonzero(tile == tile.min()), np.flatnonzero(tile == tile.max()))
        links, parent = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
        if same or tile.min() != tile.max():
            for i in range(0, len(left), STEP):
                for j in range(i if same else 0, len(right), STEP):
                    a, b = left[i : i + STEP], right[j : j + STEP]
                    r, c = compare(x[a], x[b], raw[a], raw[b], threshold)
                    r, c = a[r], b[c]
                    if same:
                        r, c = r[r < c], c[r < c]
                    links += np.bincount(r, copies[c], len(x)).astype(np.int64) + np.bincount(c, copies[r], len(x)).astype(np.int64)
                    parent = merge_links(parent, r, c)
        node = group["node"].to_numpy()
        return pd.DataFrame({"a": node, "b": node[parent], "links": links})[links > 0]

    placed = classes.select("embedding", "node", "copies", place("embedding").alias("at"))
    dealt = placed.select("embedding", "node", "copies", "at.tile", F.explode(F.sequence("at.first", "at.last")).alias("other"))
    pairs = dealt.select("embedding", "node", "copies", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    return pairs.groupBy("low", "high").applyInPandas(tiled, "a long, b long, links long")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_duplicates(read(spark, folder, "embeddings"))
