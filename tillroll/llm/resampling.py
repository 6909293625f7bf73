"""Importance resampling towards a target distribution.

Texts are bags of hashed word runs. Each hash bucket gains weight where it is
commoner in the target texts than in the corpus, and a document weighs the sum
of its buckets' gains. Adding Gumbel noise, fixed by doc_id, and keeping the
highest scores draws documents without replacement, by weight.

The cutoff is found without sorting the corpus: a quantile sketch brackets it,
exact counts of the scores beyond the bracket confirm or widen it, and only the
rows inside the bracket are sorted.
"""

from __future__ import annotations

import math
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read
from tillroll.session import checkpoint_dir

BUCKETS = 10_000
LONGEST_RUN = 3
SEED = 42
SKETCH_ERROR = 0.001

#: ASCII letters in lower case and digits stay, other ASCII bytes part words; all other bytes belong to words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))


def run_buckets(text: str | None) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of one to three consecutive words.

    A run's checksum continues that of the run without its last word.
    """
    words = (text or "").encode().translate(WORD_BYTES).split()
    joined = [b" " + word for word in words]
    sums = [list(map(crc32, words))]
    for length in range(1, LONGEST_RUN):
        sums.append(list(map(crc32, joined[length:], sums[-1])))
    return len(words), np.array([s for row in sums for s in row], dtype=np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket; each task adds up its own first."""

    def counted(batches):
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(run_buckets(text)[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counts = np.zeros(BUCKETS, dtype=np.int64)
    rows = texts.select("text").mapInPandas(counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect()
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = ((t + 1) * all_corpus / ((s + 1) * all_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def noise(doc_id: int | None) -> int:
    """Thousandths of a Gumbel-distributed number that depends on the seed and doc_id alone."""
    name = "" if pd.isna(doc_id) else int(doc_id)
    h = int(sha256(f"{SEED}:{name}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score(docs: DataFrame, target: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every document."""
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    def scored(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                n_words, buckets = run_buckets(text)
                weight = int(gains[buckets].sum())
                rows.append((n_words, len(buckets), weight, weight + noise(doc_id)))
            out = pd.DataFrame(rows, columns=["n_words", "n_features", "weight", "score"])
            yield pd.concat([batch[["doc_id"]], out], axis=1)

    schema = "doc_id long, n_words long, n_features long, weight long, score long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(scored, schema)


def order(rows: DataFrame) -> DataFrame:
    """The rows sorted over all partitions, best first, with their places (from 1) in ``place``.

    Ties go to the smaller doc_id, those without one last. Each partition
    numbers its rows; the places before it come from the partitions' sizes.
    """
    ordered = rows.orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "n_features")
    ordered = ordered.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    before, starts = 0, []
    for number, size in sorted(ordered.groupBy(part).count().collect()):
        starts.append((number, before))
        before += size
    offsets = rows.sparkSession.createDataFrame(starts, "_part long, _before long")
    place = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return ordered.withColumn("_part", part).join(F.broadcast(offsets), "_part").select(*rows.columns, place.alias("place"))


def bracket(scores: DataFrame, wanted: int, total: int) -> tuple[int | None, int | None, int]:
    """Bounds (low, high) with the cutoff in low <= score <= high, and the exact count above high.

    The sketch proposes them; while the exact counts contradict a bound, it is
    moved outwards, at last to none.
    """
    error, share = SKETCH_ERROR, 1 - wanted / total
    while True:
        ends = share - 2 * error, share + 2 * error
        low, high = scores.approxQuantile("score", [max(ends[0], 0.0), min(ends[1], 1.0)], SKETCH_ERROR)
        low, high = low if ends[0] > 0 else None, high if ends[1] < 1 else None
        above = F.lit(False) if high is None else F.col("score") > high
        reached = F.lit(True) if low is None else F.col("score") >= low
        n_above, n_reached = scores.agg(F.count_if(above), F.count_if(reached)).first()
        if n_above < wanted <= n_reached:
            return low, high, n_above
        error *= 4


def cutoff(scores: DataFrame, wanted: int, total: int) -> Column:
    """A condition on score and doc_id that the best ``wanted`` rows meet, and no others but copies of the last."""
    low, high, above = bracket(scores, wanted, total)
    inside = scores
    if low is not None:
        inside = inside.where(F.col("score") >= low)
    if high is not None:
        inside = inside.where(F.col("score") <= high)
    last = order(inside).where(F.col("place") == wanted - above).first()
    tied = F.lit(True) if last.doc_id is None else F.coalesce(F.col("doc_id") <= last.doc_id, F.lit(False))
    return (F.col("score") > last.score) | ((F.col("score") == last.score) & tied)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; rank is NULL if it is not drawn.

    Draws ``percent`` of the documents with at least ``min_words`` words, rounded
    down. NULL texts have no words, weight 0 and are never drawn. Rows that share
    a doc_id are scored and drawn one by one; a missing doc_id counts as an empty
    name. An empty target favours what is rare in the corpus.
    """
    checkpoint_dir(docs.sparkSession)
    scored = score(docs, target).checkpoint()
    able = scored.where(F.col("n_words") >= min_words)
    total = able.count()
    wanted = total * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    unranked = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select(*columns, unranked)
    chosen = (F.col("n_words") >= min_words) & cutoff(able.select("doc_id", "n_features", "score"), wanted, total)
    drawn = order(scored.where(chosen).select(*columns))
    ranked = drawn.select(*columns, F.when(F.col("place") <= wanted, F.col("place")).alias("rank"))
    return ranked.union(scored.where(~chosen).select(*columns, unranked))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw documents that resemble the benchmark's questions."""
    return resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
