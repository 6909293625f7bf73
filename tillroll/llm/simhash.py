"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Fingerprints within ``radius`` bits agree on at least one of the
``radius + 2`` choose 2 pairs of bit fields, so distinct fingerprints are
dealt to buckets by such pairs. Each bucket holds a BK-tree shard: children are
keyed by their Hamming distance to the parent, and a search follows only the
edges within the radius. Shards travel by shuffle, since their size grows with
the corpus and so could not be broadcast safely.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import components, join_salted, merge_links, read
from tillroll.session import checkpoint_dir

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
HASH_SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit fingerprint; a text without words gives 0."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    n = max(len(words) - shingle + 1, 1)
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, n, 8192):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), HASH_SEED) for i in range(start, min(start + 8192, n))),
            dtype=">u8",
        )
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n).view(">i8")[0])


def search_tree(prints: np.ndarray, radius: int) -> np.ndarray:
    """Root index per fingerprint after linking all within ``radius`` bits, by one BK-tree.

    All searches descend together: at each node the fingerprints still under way
    are compared with it at once and passed on only to child edges ``d`` with
    ``|distance - d| <= radius``.
    """
    parent, everyone = np.arange(len(prints)), np.arange(len(prints))
    stack = [(everyone, everyone)] if len(prints) else []
    while stack:
        subtree, queries = stack.pop()
        node, rest = subtree[0], subtree[1:]
        distance = np.bitwise_count(prints[queries] ^ prints[node])
        near = queries[distance <= radius]
        parent = merge_links(parent, near, np.full(len(near), node))
        edges = np.bitwise_count(prints[rest] ^ prints[node])
        for edge in np.unique(edges):
            follow = queries[np.abs(distance.astype(int) - int(edge)) <= radius]
            if len(follow):
                stack.append((rest[edges == edge], follow))
    return parent


def _groups(docs: DataFrame, shingle: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, content, fp) per row, and per fingerprint the ``first`` row of its group.

    ``content`` is a hash of the text. Groups are formed over fingerprints, so rows
    that share a doc_id but not a text are told apart. The first row has the
    smallest doc_id; a row without one comes after all others.
    """

    def hashed(batches):
        for batch in batches:
            prints = pa.array([fingerprint(text.as_py(), shingle) for text in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("content"), prints], ["doc_id", "content", "fp"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("content"))
    checkpoint_dir(docs.sparkSession)
    marked = rows.mapInArrow(hashed, "doc_id long, content long, fp long").checkpoint()
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content")
    prints = marked.groupBy("fp").agg(F.min(row).alias("first"))
    fields = radius + 2
    cuts = [64 * i // fields for i in range(fields + 1)]
    masks = [((1 << (cuts[i + 1] - cuts[i])) - 1) << cuts[i] for i in range(fields)]
    pairs = [masks[i] | masks[j] for i, j in combinations(range(fields), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in pairs]
    keys = F.array(*[F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    dealt = prints.select("fp", F.explode(keys).alias("key")).select("fp", "key.*")
    crowded = dealt.groupBy("part", "bits").agg(F.count("*").alias("n")).where("n > 1").drop("n")

    def linked(bucket: pd.DataFrame) -> pd.DataFrame:
        nodes = np.sort(bucket["fp"].to_numpy())
        out = pd.DataFrame({"a": nodes, "b": nodes[search_tree(nodes.view(np.uint64), radius)]})
        return out[out["a"] != out["b"]]

    links = dealt.join(crowded, ["part", "bits"]).groupBy("part", "bits").applyInPandas(linked, "a long, b long")
    found = components(links).withColumnRenamed("node", "fp")
    firsts = found.join(prints, "fp").groupBy("component").agg(F.min("first").alias("group_first"))
    grouped = join_salted(found, firsts, "component", "fp").select("fp", "group_first")
    return marked, prints.join(grouped, "fp", "left").select("fp", F.coalesce("group_first", "first").alias("first"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    NULL and empty texts have fingerprint zero and link like any other. The
    component id is the smallest doc_id reachable over links, NULL if no
    document there has one. Equal fingerprints are grouped before any comparison.
    """
    marked, groups = _groups(docs, shingle, radius)
    classes = groups.select("fp", F.col("first.doc_id").alias("component_id"))
    return join_salted(marked.drop("content"), classes, "fp", "doc_id").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest doc_id.

    Each row is judged by its own text, so a text of its own stays even if another
    row with the same doc_id, or without one, is a copy. Of rows equal in doc_id
    and text the one with the smallest values stays.
    """
    marked, groups = _groups(docs, shingle, radius)
    first = groups.select("first.doc_id", "first.content").distinct()
    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["content"] == b["content"])
    rows = marked.groupBy("doc_id", "content").agg(F.count("*").alias("copies"))
    dropped = rows.join(first, same(rows, first), "left_anti").select(F.col("doc_id").alias("gone_id"), F.col("content").alias("gone_content"))
    content = F.xxhash64(docs["text"])
    kept = docs.join(dropped, docs["doc_id"].cast("long").eqNullSafe(dropped["gone_id"]) & (content == dropped["gone_content"]), "left_anti")
    if rows.where("copies > 1").isEmpty():
        return kept
    return kept.groupBy("doc_id", F.xxhash64("text").alias("_content")).agg(F.min(F.struct(*docs.columns)).alias("own")).select("own.*")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read(spark, folder, "documents"))
