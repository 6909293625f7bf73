"""Byte-pair encoding and decoding of whole texts.

A word starts as one part per byte. A contiguous array holds the merge rank of
every two adjacent parts; the smallest rank is merged by deleting the boundary
between its parts, and only the ranks beside it are looked up again, until no
adjacent parts have a merge. Scanning the array is fastest for short words;
long ones take the same merges in the same order from a heap.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read
from tillroll.llm.pretokens import cut_at, load, special_strings, splitter

SHORT = 100
KNOWN_WORDS = 300_000
TEXTS_AT_ONCE = 500

Ranks = dict[tuple[bytes, bytes], int]


def merge_short(word: bytes, ranks: Ranks) -> list[bytes]:
    """The parts of a word after all merges, by scanning the array of adjacent ranks."""
    none, get = len(ranks), ranks.get
    parts = [word[i : i + 1] for i in range(len(word))]
    adjacent = [get(pair, none) for pair in zip(parts, parts[1:])]
    while adjacent and (lowest := min(adjacent)) < none:
        i = adjacent.index(lowest)
        parts[i] += parts[i + 1]
        del parts[i + 1], adjacent[i]
        if i:
            adjacent[i - 1] = get((parts[i - 1], parts[i]), none)
        if i < len(adjacent):
            adjacent[i] = get((parts[i], parts[i + 1]), none)
    return parts


def merge_long(word: bytes, ranks: Ranks) -> list[bytes]:
    """As merge_short, in n log n steps: waiting merges lie in a heap, outdated ones are skipped."""
    size = len(word)
    ends, starts = list(range(1, size + 1)), list(range(-1, size))

    def waiting(start: int) -> tuple[int, int, int, int] | None:
        middle = ends[start]
        if middle < size and (rank := ranks.get((word[start:middle], word[middle : ends[middle]]))) is not None:
            return rank, start, middle, ends[middle]

    heap = [merge for merge in map(waiting, range(size)) if merge]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        if end < size:
            starts[end] = start
        for first in (starts[start], start):
            if first >= 0 and (merge := waiting(first)):
                heappush(heap, merge)
    parts, start = [], 0
    while start < size:
        parts.append(word[start : ends[start]])
        start = ends[start]
    return parts


def byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in a vocabulary: its own if printable, else one from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec(dict):
    """Token ids, as little-endian 32-bit integers, of every pre-token met so far.

    At most ``KNOWN_WORDS`` are remembered; then the memory starts afresh.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        signs = byte_signs()
        raw = lambda token: bytes(map(signs.__getitem__, token))
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks: Ranks = {(raw(a), raw(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.ids = {raw(token): np.uint32(number).astype("<u4").tobytes() for token, number in model["vocab"].items()}
        special = special_strings(load(tokenizer_file))
        self.special = {text: np.uint32(number).astype("<u4").tobytes() for text, number in special.items()}
        self.tokens = {number: raw(token) for token, number in model["vocab"].items()}
        self.tokens |= {number: text.encode() for text, number in special.items()}
        self.cut, self.split = cut_at(special), splitter(tokenizer_file)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        data = word.encode()
        parts = (merge_short if len(data) <= SHORT else merge_long)(data, self.ranks)
        ids = b"".join(map(self.ids.__getitem__, parts))
        if len(data) <= SHORT:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        pieces = self.cut(text)
        found = [b"".join(map(self.__getitem__, self.split(piece))) for piece in pieces[::2]]
        return found[0] + b"".join(self.special[s] + ids for s, ids in zip(pieces[1::2], found[1:]))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec(tokenizer_file: str) -> Codec:
    """The codec of a Python worker, so that its tasks share what they have encoded."""
    return Codec(tokenizer_file)


def encode(text: Column, tokenizer_file: str) -> Column:
    """The token ids of each whole text as little-endian unsigned 32-bit integers (binary).

    Equal to the tokenizers library without begin and end tokens, truncation or
    padding; special strings inside a text become their own tokens. A NULL text is empty.
    ``tokenizer_file`` holds a byte-level BPE and is read by every executor.
    """

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(codec(tokenizer_file).encode)

    return encoded(F.coalesce(text, F.lit("")))


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text of token ids as ``encode`` gives them, special tokens included. NULL ids are no ids."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield ids.map(codec(tokenizer_file).decode)

    return decoded(F.coalesce(ids, F.lit(b"")))


def encode_and_decode(text: Column, tokenizer_file: str) -> Column:
    """A struct of ``ids``, as ``encode`` gives them, and ``text``, as ``decode`` gives it back from them.

    Both come from one Python worker, which holds the vocabulary and its known
    words once, and a few texts at a time.
    """

    @F.pandas_udf("ids binary, text string")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                ids = texts.iloc[start : start + TEXTS_AT_ONCE].map(codec(tokenizer_file).encode)
                yield pd.DataFrame({"ids": ids, "text": ids.map(codec(tokenizer_file).decode)})

    return coded(F.coalesce(text, F.lit("")))


def round_trips(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every text after encoding and decoding it."""
    return docs.select("doc_id", encode_and_decode(F.col("text"), tokenizer_file).alias("coded")).select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"),
    )


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded with the 50k byte-level vocabulary in TOKENIZER_DIR."""
    return round_trips(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
