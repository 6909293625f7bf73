"""Embedding near-duplicates against a brute-force comparison."""

from __future__ import annotations

import numpy as np

from pyspark.sql import functions as F

from tillroll.llm import vectors
from tillroll.llm.common import SALTS, join_salted, salts_taken


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE_ROWS", 60)
    monkeypatch.setattr(vectors, "STEP", 16)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 24))
    x = np.concatenate([centres[rng.integers(0, 40, 200)] + rng.normal(scale=0.16, size=(200, 24)), centres[:5], centres[:5] * 2]).astype(np.float32)
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *odd])]
    got = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    component = np.arange(len(x))
    for _ in range(len(x)):
        component = np.array([component[n].min() for n in near])
    assert [got[i].n_links for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(x))] == component.tolist()
    assert all(got[len(x) + i].n_links == 0 and got[len(x) + i].kept for i in range(len(odd)))


def test_equal_vectors_link_whatever_their_ids(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.0]), (4, [0.0, 1.0]), (5, [-0.0, 1.0]), (6, None), (4, [0.0, -1.0])]
    got = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    want = [(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, None), (4, 1, 4, True), (5, 1, 4, False), (6, 0, 6, True), (4, 0, 4, True)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_bounds_in_single_precision_lose_no_pair():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 40))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y = 0.95 * x + np.sqrt(1 - 0.95**2) * np.linalg.qr(np.stack([x, rng.normal(size=x.shape)], axis=2))[0][:, :, 1]
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    assert (np.abs(np.einsum("ij,ij->i", x, y) - 0.95) < 1e-12).all()
    rows, cols = vectors.compare(x, y, x, y, 0.95 - 1e-9)
    assert set(range(300)) <= {r for r, c in zip(rows.tolist(), cols.tolist()) if r == c}


def test_groups_are_repeated_only_for_salts_that_their_rows_take(spark):
    rows = spark.range(2000).select("id", F.when(F.col("id") % 2 == 0, F.lit(0)).otherwise(F.col("id")).alias("key"))
    groups = rows.groupBy("key").agg(F.count("*").alias("n"), salts_taken("id"))
    assert {(r.key == 0, bin(r._salts).count("1")) for r in groups.collect()} == {(True, SALTS), (False, 1)}
    got = join_salted(rows, groups, "key", "id").collect()
    assert len(got) == 2000 and all(r.n == (1000 if r.key == 0 else 1) for r in got)
