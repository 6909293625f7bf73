"""Benchmark decontamination that also catches re-parameterised questions.

Numbers, names and units become typed placeholders. Windows of the resulting
template are hashed and joined to those of the benchmark; a match counts when
its placeholders were filled consistently, one document value for each
benchmark value. Windows of the plain words are compared too, so that a copy
in other letter case, which has other placeholders for names, is found as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import bind, read

UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometers kilometres "
    "mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ml l liter liters litre litres gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years dollar dollars euro euros cent cents percent"
).split()
WINDOW = 8
BROADCAST_WINDOWS = 1_000_000
LEAK_SHARE, LEAK_WINDOWS = 0.5, 4
PHRASE = 5
NAME = r"\p{Lu}(?<=[\p{Ll}\p{N},;]\x20\p{Lu})[\p{L}\p{M}]*+"
NUMBER = r"\p{N}++(?:[.,]\p{N}++)?"
UNIT = r"(#n\x20{2,3})(?:" + "|".join(UNITS) + r")(?![\p{L}\p{M}])"


def _plain(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), "#", " ")


def words(text: Column) -> Column:
    """Words and numbers of a text without letter case, one for each token of its template."""
    small = F.replace(F.lower(_plain(text)), F.lit("ß"), F.lit("ss"))  # its capital form is SS
    return F.regexp_extract_all(small, F.lit(rf"[\p{{L}}\p{{M}}]++|{NUMBER}"), F.lit(0))


def template(text: Column) -> Column:
    """Lower-case words, with #name for a capitalised word inside a sentence, #n for a number and #unit for a unit after one."""
    named = F.lower(F.regexp_replace(_plain(text), NAME, "#name"))
    numbered = F.regexp_replace(named, NUMBER, " #n ")
    return F.array_remove(F.split(F.regexp_replace(numbered, UNIT, "$1#unit"), r"[^#\p{L}\p{M}]++"), "")


def windows(tokens: Column, size: int) -> Column:
    """Hash of each window of ``size`` tokens; a shorter text is one window."""

    def hashed(all_: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(all_) - size, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(all_, i + k) for k in range(size)]))

    return bind(F.transform(tokens, lambda t: F.xxhash64(t)), hashed)


def _templates(rows: DataFrame, *kept: str) -> DataFrame:
    return rows.select(*kept, "text", words(F.col("text")).alias("tokens")).withColumn("form", template(F.col("text")))


def _matches(docs: DataFrame, benchmark: DataFrame, size: int) -> DataFrame:
    """The rows of ``find_leaks`` with n_literal and item_literal, the same counts for windows that can match with changed values.

    ``telling`` is false where an item of fewer than ``PHRASE`` words is less than
    ``LEAK_SHARE`` of the text: it may stand there by chance.
    """
    part = lambda name, at: F.slice(name, F.col(at) + 1, size)
    items = _templates(benchmark, "item_id").withColumn("by_form", windows(F.col("form"), size)).withColumn("by_words", windows(F.col("tokens"), size))
    items = items.select("item_id", "tokens", "form", F.posexplode(F.arrays_zip("by_form", "by_words")).alias("item_at", "by"))
    items = items.select("item_id", "item_at", "by", part("form", "item_at").alias("item_form"), part("tokens", "item_at").alias("item_tokens"))
    items = items.where(F.size("item_tokens") > 0)
    items = items.withColumn("literal", F.size(F.filter("item_form", lambda w: ~w.startswith("#"))) * 2 >= size)
    keys = F.when(F.col("literal"), F.array_distinct(F.array("by.by_form", "by.by_words"))).otherwise(F.array("by.by_words"))
    items = items.withColumn("hash", F.explode(keys)).drop("by")
    hashes = items.select("hash").distinct()
    small = hashes.count() <= BROADCAST_WINDOWS
    hashes = F.broadcast(hashes) if small else hashes
    short = [r.n for r in items.select(F.size("item_tokens").alias("n")).where(F.col("n") < size).distinct().collect()]
    every = F.array(windows(F.col("form"), size), *[windows(F.col("tokens"), n) for n in [size, *sorted(short)]])
    texts = _templates(docs.where(F.col("doc_id").isNotNull()), "doc_id")
    # Texts stay with their windows only if these are looked up in place; a shuffle would move a text once per window.
    kept = ["doc_id", "tokens", "form"] if small else ["doc_id"]
    seen = texts.select(*kept, F.explode(every).alias("hashes")).select(*kept, F.posexplode("hashes").alias("at", "hash"))
    found = seen.join(hashes, "hash", "left_semi")
    if not small:
        hits = found.groupBy("doc_id").agg(F.collect_set(F.struct("at", "hash")).alias("hits"))
        found = _templates(docs.join(hits, "doc_id"), "doc_id", "hits").select("doc_id", "tokens", "form", F.inline("hits"))
    found = found.select("doc_id", F.size("tokens").alias("length"), "hash", part("form", "at").alias("form"), part("tokens", "at").alias("tokens"))
    slots = lambda name: F.transform(F.filter(F.arrays_zip("form", name), lambda z: z.form.startswith("#")), lambda z: z[name])
    pairs = found.join(items, "hash").withColumn("ours", slots("tokens")).withColumn("theirs", slots("item_tokens"))
    different = lambda values: F.size(F.array_distinct(values))
    filled = different(F.arrays_zip("ours", "theirs"))
    changed = F.col("literal") & (F.col("form") == F.col("item_form")) & (filled == different(F.col("ours"))) & (filled == different(F.col("theirs")))
    pairs = pairs.where((F.slice("tokens", 1, F.size("item_tokens")) == F.col("item_tokens")) | changed)
    words_of_item = F.size("item_tokens")
    telling = (words_of_item >= PHRASE) | (words_of_item >= F.col("length") * LEAK_SHARE)
    counts = lambda of_all, of_literal: (F.count("*").alias(of_all), F.count_if("literal").alias(of_literal))
    lengths = items.select("item_id", "item_at", "literal").distinct().groupBy("item_id").agg(*counts("item_windows", "item_literal"))
    matched = pairs.groupBy("doc_id", "item_id", "item_at", "literal").agg(F.bool_or(telling).alias("telling"))
    matched = matched.groupBy("doc_id", "item_id").agg(*counts("n_windows", "n_literal"), F.bool_or("telling").alias("telling"))
    return matched.join(lengths, "item_id")


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """(doc_id, item_id, n_windows, item_windows): benchmark items found in documents.

    ``n_windows`` counts an item's distinct windows that a document repeats.
    Windows with fewer than half their words literal must have equal words, and
    so must an item shorter than a window if the text goes on around it. NULL
    and empty texts match nothing.
    """
    return _matches(docs, benchmark, size).select("doc_id", "item_id", "n_windows", "item_windows")


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item.

    A document holds an item when it repeats ``LEAK_SHARE`` of its windows and
    at least ``LEAK_WINDOWS``, or all windows of an item with no more than that;
    one phrase in common with a longer item is no leak. An item of fewer than
    ``PHRASE`` words must also make up ``LEAK_SHARE`` of the text. Copies with changed
    values are measured by the windows that can match them. Each row is judged by
    its own text, whether or not other rows share its doc_id or it has none.
    """

    def enough(found: str, of: str) -> Column:
        most = F.greatest(F.col(of) * LEAK_SHARE, F.lit(LEAK_WINDOWS))
        return (F.col(found) > 0) & (F.col(found) >= F.when(F.col("item_windows") <= LEAK_WINDOWS, F.col(of)).otherwise(most))

    row = F.sha2(F.concat_ws(" ", F.col("doc_id").cast("string"), "text"), 256)
    leaks = _matches(docs.select(row.alias("doc_id"), "text"), benchmark, WINDOW).where("telling")
    leaks = leaks.where(enough("n_windows", "item_windows") | enough("n_literal", "item_literal")).select(F.col("doc_id").alias("leaked_row")).distinct()
    return docs.join(leaks, row == leaks["leaked_row"], "left_anti")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
