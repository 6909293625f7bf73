"""Quality classifier: a small convolutional network over the bytes of whole texts.

Learned filters slide over overlapping chunks that cover the document. Each
filter is max-pooled per chunk; the chunks' mean and maximum enter one logistic
output. Training and scoring are plain numpy.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read

CHUNK, OVERLAP, WIDTH, FILTERS = 512, 64, 6, 24
TRAIN_ROWS, TRAIN_CHUNKS = 4000, 6
DRAWN_CHUNKS = (1 << 20) // (CHUNK - OVERLAP)


def chunks(text: str | None) -> np.ndarray:
    """Overlapping chunks of a text's bytes, the last ones padded with zeros; at least one."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    step = CHUNK - OVERLAP
    n = max(1, -(-(len(data) - OVERLAP) // step))
    padded = np.zeros(n * step + OVERLAP, dtype=np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step]


def drawn(text: str | None, most: int = DRAWN_CHUNKS) -> np.ndarray:
    """All chunks of a text, or ``most`` random ones from the whole of a longer text."""
    rows = chunks(text)
    return rows if len(rows) <= most else rows[np.sort(np.random.default_rng(len(rows)).choice(len(rows), most, replace=False))]


def pooled(tables: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Largest response of each filter in each chunk, and where it is."""
    span = CHUNK - WIDTH + 1
    total = tables[0][rows[:, :span]]
    for k in range(1, WIDTH):
        total += tables[k][rows[:, k : k + span]]
    at = total.argmax(axis=1)
    return np.maximum(np.take_along_axis(total, at[:, None], axis=1)[:, 0], 0), at


def features(top: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean and maximum over each document's chunks; ``first`` is where each begins."""
    counts = np.diff(np.append(first, len(top)))[:, None]
    return np.hstack([np.add.reduceat(top, first) / counts, np.maximum.reduceat(top, first)])


def train(texts: list[str], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Model of whole texts; see ``train_chunks``."""
    return train_chunks([chunks(t) for t in texts], labels)


def train_chunks(parts: list[np.ndarray], labels: np.ndarray, epochs: int = 12, seed: int = 3) -> tuple[np.ndarray, np.ndarray, float]:
    """Filter tables (width, byte, filter), output weights and bias, by Adam.

    Training sees up to ``TRAIN_CHUNKS`` random chunks of a text per epoch;
    scoring always sees all of them.
    """
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.15, (WIDTH, 256, FILTERS)).astype(np.float32), rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32), np.zeros(1, np.float32)]
    moment = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(parts))
        for start in range(0, len(order), 32):
            batch = order[start : start + 32]
            picked = [parts[i][rng.permutation(len(parts[i]))[:TRAIN_CHUNKS]] for i in batch]
            sizes = np.array([len(p) for p in picked])
            first, rows = np.append(0, np.cumsum(sizes)[:-1]), np.concatenate(picked)
            top, at = pooled(params[0], rows)
            x = features(top, first)
            error = (1 / (1 + np.exp(-(x @ params[1] + params[2]))) - labels[batch]) / len(batch)
            owner = np.repeat(np.arange(len(batch)), sizes)
            largest = top == x[owner, FILTERS:]
            back = error[owner, None] * (params[1][:FILTERS] / sizes[owner, None] + params[1][FILTERS:] * largest) * (top > 0)
            tables = np.zeros_like(params[0])
            filters = np.broadcast_to(np.arange(FILTERS), at.shape)
            for k in range(WIDTH):
                np.add.at(tables[k], (np.take_along_axis(rows, at + k, axis=1), filters), back)
            step += 1
            rate = 0.01 * (1 - epoch / epochs)
            for p, (m, v), g in zip(params, moment, [tables, x.T @ error, error.sum(keepdims=True)]):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return params[0], params[1], float(params[2][0])


def score(model: tuple, text: str | None) -> float:
    """Probability that a whole text is good; long texts go through in blocks of chunks."""
    tables, weights, bias = model
    rows = chunks(text)
    top = np.concatenate([pooled(tables, rows[i : i + 64])[0] for i in range(0, len(rows), 64)])
    return float(1 / (1 + np.exp(-(features(top, np.array([0]))[0] @ weights + bias))))


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> tuple:
    """Train on at most ``rows`` labelled documents, taken in hash order.

    Documents whose crc32(doc_id) is divisible by 5 are held out. Without any
    labelled row every text scores 0.5. The driver gets at most
    ``DRAWN_CHUNKS`` chunks of a text, drawn from all of it.
    """

    def cut(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "chunks": [drawn(t).tobytes() for t in batch["text"]]})

    learn = labels.where("quality is not null and crc32(cast(doc_id as string)) % 5 <> 0")
    learn = learn.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = docs.select("doc_id", "text").join(F.broadcast(learn), "doc_id").select(F.col("doc_id").cast("long"), F.col("quality").cast("double"), "text")
    sample = sorted(found.mapInPandas(cut, "doc_id long, quality double, chunks binary").collect(), key=lambda r: (r.doc_id, r.chunks))
    if not sample:
        return np.zeros((WIDTH, 256, FILTERS), np.float32), np.zeros(2 * FILTERS, np.float32), 0.0
    return train_chunks([np.frombuffer(r.chunks, dtype=np.uint8).reshape(-1, CHUNK) for r in sample], np.array([r.quality for r in sample], dtype=np.float32))


def classify(docs: DataFrame, model: tuple, threshold: float = 0.3) -> DataFrame:
    """``docs`` with score (0 to 1) and predicted (1 from ``threshold`` on); NULL texts count as empty."""

    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([score(model, t) for t in texts], dtype="float64")

    out = docs.withColumn("score", F.pandas_udf(scored, "double")("text"))
    return out.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_predicted(docs: DataFrame, model: tuple, threshold: float = 0.3) -> DataFrame:
    """The documents that the classifier accepts, with their own columns."""
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own")
    return classify(docs.select("text", own), model, threshold).where("predicted = 1").select("own.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = classify(docs.select("doc_id", "text"), fit(docs, read(spark, folder, "labels")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
