"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import negatives


def brute_force(rows, is_anchor):
    rows = [(i, label, np.floor(256 * np.array(v, dtype=float)).astype(int)) for i, v, label in sorted(rows, key=lambda r: r[0])]
    out = []
    for a, label, v in rows:
        if not is_anchor(a):
            continue
        scored = sorted(((-int(v @ x), i, other) for i, other, x in rows if i != a))
        for minus, p, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(i, -s) for s, i, other in scored if other != label and 50 * -minus <= 100 * -s <= 95 * -minus]
            out += [(a, p, rank, i, -minus, s) for rank, (i, s) in enumerate(fits[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [True, False])
def test_equals_brute_force(spark, monkeypatch, small):
    if small:  # many cells, shards and blocks
        for name, value in (("GUIDES", 12), ("CELL_ROWS", 50), ("CELL_SEARCHES", 20)):
            monkeypatch.setattr(negatives, name, value)
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(12, 8))
    x = np.concatenate([centres[pick.integers(0, 12, 500)] + pick.normal(scale=0.3, size=(500, 8)), centres[:1].repeat(200, axis=0), np.zeros((5, 8))])
    rows = [(i, v, int(pick.integers(0, 4))) for i, v in enumerate(x.astype(np.float32).tolist())]
    odd = [(1000, None, 1), (1010, [1.0] * 8, None), (1020, [float("nan")] * 8, 1), (1030, [None] * 8, 1), (None, [1.0] * 8, 1), (0, rows[0][1], rows[0][2])]
    table = spark.createDataFrame([(*r, 7) for r in rows + odd], "vec_id long, embedding array<float>, label int, cell int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # cells lie in several partitions
    try:
        got = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, got)) == brute_force(rows, lambda i: i % 10 == 0) != []


def test_tree_equals_exact_scan(monkeypatch):
    import pandas as pd

    pick = np.random.default_rng(4)
    rows = pd.DataFrame({"vec_id": pick.permutation(900), "embedding": list(pick.normal(size=(900, 5)).round(1)), "label": pick.integers(0, 3, 900)})
    top = negatives.Top(5, 256.0**2 * 200, None, None, None, 0)
    asked = rows[:40].rename(columns={"vec_id": "anchor_id"}).assign(positive_id=0, positive_score=0, low=-90_000.0, high=150_000.0)
    results = []
    for leaf in (16, 5000):
        monkeypatch.setattr(negatives, "LEAF_ROWS", leaf)
        results.append(negatives.search(asked, rows, top, False, 4).sort_values(["anchor_id", "score", "vec_id"]).values.tolist())
    assert results[0] == results[1] and len(results[0]) == 160


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(none, F.col("vec_id") % 10 == 0).collect() == []
