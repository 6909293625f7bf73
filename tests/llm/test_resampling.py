"""Resampling against a plain computation that sorts all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from conftest import scale_dir
from tillroll.llm import resampling


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain(docs, target, percent, min_words):
    bucket = lambda f: crc32(f.encode()) % 10000
    s, t = (Counter(bucket(f) for text in texts for f in features(text)[1]) for texts in ([x for _, x in docs], target))
    every, aim = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (every + 10000) / ((s[b] + 1) * (aim + 10000))))
    rows = []
    for doc_id, text in docs:
        n, found = features(text)
        h = int(sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in found)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n))
    able = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[1]))
    drawn = able[: len(able) * percent // 100]
    rest = rows.copy()
    for row in drawn:
        rest.remove(row)
    return sorted([str((*r[:4], i)) for i, r in enumerate(drawn, 1)] + [str((*r[:4], None)) for r in rest])


@pytest.mark.parametrize("percent,error", [(5, 0.001), (5, 1e-7), (50, 0.2), (100, 0.001), (1, 0.001)])
def test_equals_plain_computation(spark, monkeypatch, percent, error):
    monkeypatch.setattr(resampling, "SKETCH_ERROR", error)
    pick = random.Random(7)
    words = ["Is", "the", "answer", "état", "漢字", "x1", "Z", "of", "7", "a-b", "end.\x0b"]
    docs = [(i, " ".join(pick.choices(words, k=pick.randrange(40)))) for i in range(300)]
    docs += [docs[3]] * 30 + [(None, docs[5][1]), (None, None), (900, None), (901, ""), (902, "the answer " * 3000)]
    target = [" ".join(pick.choices(words[:4], k=12)) for _ in range(20)] + [None]
    frame = spark.createDataFrame([(*d, "other", 0) for d in docs], "doc_id long, text string, place string, _at int").repartition(5)
    got = resampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent, 15)
    assert sorted(str(tuple(r)) for r in got.collect()) == plain(docs, target, percent, 15)


def test_stored_documents(spark, odd_dir):
    for folder in (odd_dir, scale_dir("sf0.001")):
        docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("text").collect()]
        assert sorted(str(tuple(r)) for r in resampling.resampled_documents(spark, folder).collect()) == plain(docs, target, 5, 20)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).collect() == []
