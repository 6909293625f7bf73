"""Token counts from distinct pre-tokens, without token ids of whole texts.

Each document is reduced to the frequencies of its pre-tokens. The pieces of
every distinct pre-token are counted once and joined to those frequencies. Hot
pre-tokens, which make up most of any text, are joined by a small broadcast
table and summed on the spot; only the rare ones cross a shuffle, which brings
all frequencies of a pre-token together.
"""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.common import read
from tillroll.llm.pretokens import cut_at, load, special_strings, splitter
from tillroll.session import checkpoint_dir

HOT_DOCS = 4_000
HOT_WORDS = 100_000
SPLIT_DOCS = 500


def count_pieces(tokenizer: Tokenizer, words: pd.Series) -> dict[str, int]:
    """The number of tokens of each distinct pre-token."""
    distinct = words.unique().tolist()
    return dict(zip(distinct, map(len, tokenizer.encode_batch_fast(distinct, add_special_tokens=False))))


def word_frequencies(docs: DataFrame, tokenizer_file: str, known: dict[str, int]) -> DataFrame:
    """Each document's tokens in special strings and ``known`` pre-tokens, and the frequencies of its others."""

    def split(batches):
        special = special_strings(load(tokenizer_file))
        cut, words_of = cut_at(special), splitter(tokenizer_file)
        for batch in batches:
            for start in range(0, len(batch), SPLIT_DOCS):
                part, rows = batch.iloc[start : start + SPLIT_DOCS], []
                for text in part["text"]:
                    pieces = cut(text)
                    words = Counter(word for piece in pieces[::2] for word in words_of(piece))
                    rest = {word: n for word, n in words.items() if word not in known}
                    tokens = len(pieces) // 2 + sum(n * known[word] for word, n in words.items() if word in known)
                    rows.append((tokens, list(rest), list(rest.values())))
                out = pd.DataFrame(rows, columns=["known_tokens", "words", "counts"], index=part.index)
                yield pd.concat([part[["row", "doc_id", "n_bytes"]], out], axis=1)

    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")
    )
    schema = "row long, doc_id long, n_bytes long, known_tokens long, words array<string>, counts array<long>"
    return sized.mapInPandas(split, schema)


def hot_words(docs: DataFrame, tokenizer_file: str) -> dict[str, int]:
    """Pieces of the most frequent pre-tokens of about ``HOT_DOCS`` documents, ``HOT_WORDS`` at most.

    Which pre-tokens these are decides how their counts are joined, not what comes out.
    """
    some = docs.sample(min(1.0, HOT_DOCS / max(docs.count(), 1)), seed=1)
    words = word_frequencies(some, tokenizer_file, {}).select(F.explode(F.arrays_zip("words", "counts")).alias("w"))
    common = words.groupBy("w.words").agg(F.sum("w.counts").alias("n")).orderBy(F.desc("n"), "words").limit(HOT_WORDS)
    return count_pieces(load(tokenizer_file), common.select("words").toPandas()["words"])


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every document; a NULL text is empty.

    ``tokenizer_file`` is a tokenizers .json; the counts are those of the library
    without begin and end tokens. Special strings inside a text count as one token
    each. Rows that share a doc_id are counted one by one.
    """

    def weighed(batches):
        tokenizer = load(tokenizer_file)
        for batch in batches:
            pieces = count_pieces(tokenizer, batch["word"])
            yield pd.DataFrame({"row": batch["row"], "tokens": batch["n"] * batch["word"].map(pieces)})

    checkpoint_dir(docs.sparkSession)
    split = word_frequencies(docs, tokenizer_file, hot_words(docs, tokenizer_file)).checkpoint()
    rare = split.select("row", F.explode(F.arrays_zip("words", "counts")).alias("w")).select(
        "row", F.col("w.words").alias("word"), F.col("w.counts").alias("n")
    )
    together = rare.repartition("word").sortWithinPartitions("word")
    tokens = together.mapInPandas(weighed, "row long, tokens long").groupBy("row").agg(F.sum("tokens").alias("tokens"))
    n_tokens = F.col("known_tokens") + F.coalesce("tokens", F.lit(0))
    return split.join(tokens, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit")
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 49k word-end vocabulary in TOKENIZER_DIR."""
    return count_tokens(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
