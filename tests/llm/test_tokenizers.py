"""Token counts, ids and decoded texts equal those of the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from conftest import scale_dir
from tillroll.llm import bpe, pretokens, tokens

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

#: Made up: special strings, odd white space, contractions, other scripts, new and rare characters, long words.
TEXTS = [
    None, "", " ", "\n\n  a", "It's they'LL 'stra !'s ''", "a<|endoftext|>b <|startoftext|><|endoftext|>", "<|ENDOFTEXT|> <|endoftext|",
    "ΟΔΟΣ Σ İstanbul straße é ﬁ Ᲊ ՘ 😀👩‍👩‍👧 漢字 𝟘𐵐", "x" * 5000, "ab" * 3000 + " " * 700 + "!?" * 400, "1234567 3.14 ½²",
    "".join(random.Random(3).choices("etaoin shrdlu", k=20_000)), "".join(random.Random(4).choices("aehinrst", k=4_000)), "\x1c\x85 a b�\x00",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i // 2, "other", text) for i, text in enumerate(TEXTS + TEXTS[:3])] + [(None, None, "one two")]
    return spark.createDataFrame(rows, "doc_id long, row string, text string")


def test_every_settled_character_splits_as_in_the_library():
    for file in (BYTES, WORDS):
        split, library = pretokens.splitter(file), pretokens.load(file)
        for number in range(0x10000):
            text = f"a{chr(number)}1{chr(number)}!{chr(number)}{chr(number)} " if not 0xD800 <= number < 0xE000 else ""
            if pretokens.UNSETTLED.search(text):
                continue
            normal = library.normalizer.normalize_str(text) if library.normalizer else text
            assert split(text) == [normal[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(normal)], hex(number)


def test_both_merges_agree():
    ranks, pick = bpe.Codec(BYTES).ranks, random.Random(5)
    for alphabet in ("ab", "aehinrst", " the", "\n\t é漢"):
        for size in (0, 1, 2, 7, 60, 300):
            word = "".join(pick.choices(alphabet, k=size)).encode()
            assert bpe.merge_short(word, ranks) == bpe.merge_long(word, ranks)


def test_forgetting_words_changes_no_id(monkeypatch):
    text = " ".join(f"word{i} of {i}" for i in range(50))
    want = bpe.Codec(BYTES).encode(text)
    monkeypatch.setattr(bpe, "KNOWN_WORDS", 5)
    few = bpe.Codec(BYTES)
    assert few.encode(text) == want and len(few) <= 5


def test_ids_and_texts_equal_the_library(docs):
    library = pretokens.load(BYTES)
    coded = docs.select("text", bpe.encode(docs.text, BYTES).alias("ids"))
    for text, ids, decoded in coded.select("text", "ids", bpe.decode(coded.ids, BYTES)).collect():
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert decoded == (text or "") == library.decode(want, skip_special_tokens=False)


def test_round_trips_describe_ids_and_text(docs):
    library = pretokens.load(BYTES)
    want = []
    for row in docs.collect():
        ids = np.array(library.encode(row.text or "", add_special_tokens=False).ids, "<u4")
        want.append((row.doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((row.text or "").encode()).hexdigest()))
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in bpe.round_trips(docs, BYTES).collect())


def test_round_trips_hold_one_vocabulary_per_task(docs):
    plan = bpe.round_trips(docs, BYTES)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("hot", [0, 3, 100_000])
def test_counts_equal_the_library(docs, monkeypatch, hot):
    monkeypatch.setattr(tokens, "HOT_WORDS", hot)
    library = pretokens.load(WORDS)
    size = lambda text: len(library.encode(text or "", add_special_tokens=False))
    want = [(r.doc_id, len((r.text or "").encode()), size(r.text), size(r.text) > 50) for r in docs.collect()]
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in tokens.count_tokens(docs, WORDS, 50).collect())


def test_counts_of_stored_documents(spark):
    for scale in ("odd", "sf0.01"):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{scale_dir(scale)}/documents.parquet").select("doc_id", "text").collect()}
        library = pretokens.load(WORDS)
        want = {i: len(e) for i, e in zip(texts, library.encode_batch([t or "" for t in texts.values()], add_special_tokens=False))}
        assert {r.doc_id: r.n_tokens for r in tokens.document_tokens(spark, scale_dir(scale)).collect()} == want


def test_empty_tables(docs):
    none = docs.where("false")
    assert tokens.count_tokens(none, WORDS).collect() == bpe.round_trips(none, BYTES).collect() == []
