"""Personal data: exact base patterns, plus further candidates chosen by boosted trees.

Emails, IP addresses, payment cards and international phone numbers are found
by their format and checks. High-recall generators also propose every longer
run of digits and separators, disguised or dotless mail addresses and runs of
hexadecimal groups. Boosted trees learn which of those that the base patterns
miss are personal, from national formats, checksums and the words before them,
and keep candidates above a calibrated threshold. All texts are processed by
Spark expressions alone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import bind, read

LOCAL = "A-Za-z0-9._%+-"
#: Kind, pattern and a cheap test that every text with a match passes. \G lets a match begin right after the last one.
KINDS = [
    ("email", rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    ("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
    ("card", r"[0-9][0-9\x20-]{10,}(?<=[0-9])", r"[0-9][0-9\x20-]{10}"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
]
AT = r"(?:@|[(\[](?i:at)[)\]])"
DOT = r"(?:\.|\x20?[(\[](?i:dot)[)\]]\x20?)"
CANDIDATES = [
    ("number", r"[0-9][0-9\x20().-]{5,}[0-9]", r"[0-9][0-9\x20().-]{5}"),
    ("address", rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++\x20?{AT}\x20?[A-Za-z0-9-]++(?:{DOT}[A-Za-z0-9-]++)*+", AT),
    ("host", r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![0-9A-Za-z:])", r":[0-9A-Fa-f]{0,4}:"),
]
NUMBER, ADDRESS, HOST = range(len(KINDS), len(KINDS) + len(CANDIDATES))
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Words shortly before a candidate; their place in this list, from 1, is the feature.
CONTEXTS = [rf"(?i)(?<!\p{{L}})(?:{w})[^\n\p{{N}}]{{0,8}}$" for w in ("tele?(?:fon|phone)?|phone|call|mobile|fax|contact", "ssn|account|passport", "card|visa", "e?-?mail|write to")]
#: National phone numbers and social security numbers.
NATIONAL = r"^(?:0[1-9][0-9]{1,3}\)?[\x20-][0-9]{5,8}|[2-9][0-9]{2}(?:-|\)\x20?)[2-9][0-9]{2}-[0-9]{4}|(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})$"
CARD = r"^[3-6][0-9]{3}([.\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$"
DISGUISED = rf"[(\[](?i:at)[)\]].*{DOT}[A-Za-z]{{2,}}$"
IPV6 = r"^(?=.*[0-9])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?!.*::.*::)[0-9A-Fa-f]{3,4}:.*:.*)$"
DATE = r"^(?:(?:19|20)[0-9]{2}[.\x20-]?[01][0-9][.\x20-]?[0-3][0-9]|[0-3]?[0-9][.-][0-3]?[0-9][.-](?:19|20)[0-9]{2})(?![0-9])"
SPANS = "array<struct<start:int,end:int,kind:int,text:string,before:string>>"
FEATURES = ("kind", "format", "date", "digits", "marks", "dots", "plus", "context", "glued")
SAMPLE_DOCS = 20_000


def matches(text: Column, kind: int, pattern: str, test: str) -> Column:
    """Leftmost, non-overlapping matches with code point offsets and up to 24 characters before them."""

    def placed(parts: Column) -> Column:
        def step(done: Column, part: Column) -> Column:
            start = done.at + F.length(part.gap)
            end = start + F.length(part.hit)
            span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), part.hit.alias("text"), F.right(part.gap, F.lit(24)).alias("before"))
            return F.struct(end.alias("at"), F.concat(done.out, F.array(span)).alias("out"))

        first = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("out"))
        return F.aggregate(parts, first, step, lambda done: done.out)

    hits, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern)
    parts = F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    parts = F.filter(parts, lambda p: p.hit.isNotNull())
    return F.when(text.rlike(test), placed(parts)).otherwise(F.array().cast(SPANS))


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def confirmed(span: Column) -> Column:
    """Whether a base match passes the checks of its kind."""
    count = F.length(digits(span.text))
    return (
        F.when(span.kind == 0, True)
        .when(span.kind == 1, span.text.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        .when(span.kind == 2, F.when(count.between(12, 19), F.call_function("luhn_check", digits(span.text))).otherwise(False))
        .otherwise(count.between(9, 15))
    )


def base_spans(text: Column) -> Column:
    # A second separator in a row ends a card number; as '_' it keeps its length.
    single = F.regexp_replace(text, r"(?<=[\x20-])[\x20-]", "_")
    found = [matches(single if name == "card" else text, i, pattern, test) for i, (name, pattern, test) in enumerate(KINDS)]
    return F.filter(F.concat(*found), confirmed)


def features(span: Column) -> Column:
    count = lambda pattern: F.regexp_count(span.text, F.lit(pattern))
    context = F.coalesce(*[F.when(span.before.rlike(words), i) for i, words in enumerate(CONTEXTS, 1)], F.lit(0))
    card = F.when(span.text.rlike(CARD), F.call_function("luhn_check", digits(span.text))).otherwise(False)
    known = F.when(span.kind == NUMBER, span.text.rlike(NATIONAL) | card).when(span.kind == ADDRESS, span.text.rlike(DISGUISED))
    return F.struct(
        span.kind.alias("kind"), known.otherwise(span.text.rlike(IPV6) & span.text.contains(":")).cast("int").alias("format"),
        span.text.rlike(DATE).cast("int").alias("date"), count("[0-9]").alias("digits"), count(r"[\x20()-]").alias("marks"),
        count(r"\.").alias("dots"), span.before.endswith("+").cast("int").alias("plus"), context.alias("context"),
        span.before.rlike(r"[\p{L}\p{N}_]$").cast("int").alias("glued"),
    )


def personal(f: Column) -> Column:
    """Whether a candidate's own format, or a word before it that suits its kind and length, speaks for personal data."""
    number = ((f.context == 1) & f.digits.between(7, 15)) | ((f.context == 2) & f.digits.between(6, 18))
    named = F.when(f.kind == NUMBER, number & (f.date == 0) & (f.dots < 3)).otherwise((f.kind == ADDRESS) & (f.context == 4))
    return (f.glued == 0) & ((f.format == 1) | named)


def proposed(text: Column) -> Column:
    """Candidates of all generators that no base span overlaps."""
    found = F.concat(*[matches(text, i, *c[1:]) for i, c in enumerate(CANDIDATES, len(KINDS))])
    return bind(base_spans(text), lambda base: F.struct(base.alias("base"), F.filter(found, lambda s: ~overlaps(s, base)).alias("more")))


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o.start < span.end) & (span.start < o.end))


@dataclass(frozen=True)
class Model:
    """Boosted trees: each is a leaf value or (feature, bound, tree up to it, tree above it)."""

    trees: tuple = ()
    threshold: float = math.inf

    def score(self, row: dict) -> float:
        def value(tree):
            return value(tree[2] if row[tree[0]] <= tree[1] else tree[3]) if isinstance(tree, tuple) else tree

        return sum(value(t) for t in self.trees)

    def column(self, f: Column) -> Column:
        def value(tree):
            return F.when(f[tree[0]] <= tree[1], value(tree[2])).otherwise(value(tree[3])) if isinstance(tree, tuple) else F.lit(float(tree))

        total = F.lit(0.0)
        for tree in self.trees:
            total = total + value(tree)
        return total


def _grow(rows: list[tuple[dict, float, float]], depth: int):
    """Regression tree on (features, gradient, weight) by least squares."""
    total, weight = sum(g for _, g, _ in rows), sum(w for _, _, w in rows)
    leaf, best = total / (weight + 1.0), None
    for name in FEATURES if depth else ():
        left_g = left_w = 0.0
        sums: dict[int, list[float]] = {}
        for row, g, w in rows:
            pair = sums.setdefault(row[name], [0.0, 0.0])
            pair[0] += g
            pair[1] += w
        for bound in sorted(sums)[:-1]:
            left_g, left_w = left_g + sums[bound][0], left_w + sums[bound][1]
            gain = left_g**2 / (left_w + 1) + (total - left_g) ** 2 / (weight - left_w + 1)
            if best is None or gain > best[0]:
                best = (gain, name, bound)
    if best is None or best[0] <= total**2 / (weight + 1) + 1e-9:
        return leaf
    _, name, bound = best
    return (name, bound, _grow([r for r in rows if r[0][name] <= bound], depth - 1), _grow([r for r in rows if r[0][name] > bound], depth - 1))


def boost(counts: list[tuple[dict, int, int]], rounds: int = 12, depth: int = 3, precision: float = 0.95) -> Model:
    """Fit trees to (features, personal, other) counts and calibrate the threshold.

    The threshold is the lowest score from which on at least ``precision`` of
    the candidates are personal; if there is none, nothing is selected.
    """
    trees: tuple = ()
    for _ in range(rounds):
        rows = []
        for f, yes, no in counts:
            p = 1 / (1 + math.exp(-Model(trees).score(f)))
            rows.append((f, yes - (yes + no) * p, (yes + no) * max(p * (1 - p), 1e-6)))
        if rows:
            trees += (_grow(rows, depth),)
    threshold, good, seen = math.inf, 0, 0
    by_score: dict[float, list[int]] = {}
    for f, yes, no in counts:
        pair = by_score.setdefault(round(Model(trees).score(f), 9), [0, 0])
        pair[0] += yes
        pair[1] += yes + no
    for score in sorted(by_score, reverse=True):
        good, seen = good + by_score[score][0], seen + by_score[score][1]
        if good < precision * seen:
            break
        threshold = score - 1e-6
    return Model(trees, threshold)


def fit(docs: DataFrame, most: int = SAMPLE_DOCS) -> Model:
    """Train on candidates of about ``most`` documents at most, chosen by hash.

    Only candidates that the base patterns miss are learned from, and only
    counts per distinct feature set reach the driver.
    """
    parts = max(1, -(-docs.count() // most))
    text = F.coalesce("text", F.lit(""))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == 0).where(text.rlike("|".join(c[2] for c in CANDIDATES))).select(text.alias("text"))
    spans = sample.select(proposed(F.col("text")).alias("found")).select(F.explode("found.more").alias("span"))
    rows = spans.select(features(F.col("span")).alias("f"))
    rows = rows.select(F.struct(*[F.least(F.col(f"f.{n}"), F.lit(32)).alias(n) for n in FEATURES]).alias("f"), personal(F.col("f")).cast("int").alias("yes"))
    counts = rows.groupBy("f").agg(F.sum("yes"), F.sum(1 - F.col("yes"))).collect()
    return boost(sorted(((f.asDict(), yes, no) for f, yes, no in counts), key=lambda c: tuple(c[0].values())))


def with_spans(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with _spans: all personal data by start, then kind. A NULL or empty text has none."""

    def chosen(text: Column) -> Column:
        kept = lambda s: bind(features(s), model.column) >= model.threshold
        return bind(proposed(text), lambda found: F.array_sort(F.concat(found.base, F.filter(found.more, kept))))

    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("_spans", F.when(text.rlike(rf"[0-9]|{AT}"), chosen(text)).otherwise(F.array().cast(SPANS)))


def _named(spans: Column) -> Column:
    names = F.array(*[F.lit(k[0]) for k in [*KINDS, *CANDIDATES]])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start.cast("string"), s.end.cast("string"))), ",")


def redact(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, as in [EMAIL]; overlapping spans become one."""
    names = F.array(*[F.lit(f"[{k[0].upper()}]") for k in [*KINDS, *CANDIDATES]])
    text = F.col("text")

    def step(done: Column, s: Column) -> Column:
        fresh = F.array(F.substring(text, done.at + 1, s.start - done.at), names[s.kind])
        return F.struct(F.greatest(done.at, s.end).alias("at"), F.when(s.start >= done.at, F.concat(done.out, fresh)).otherwise(done.out).alias("out"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    whole = F.aggregate("_spans", first, step, lambda d: F.concat(F.array_join(d.out, ""), F.substring(text, d.at + 1, F.length(text))))
    clean = F.when(F.size("_spans") > 0, whole).otherwise(text)
    return with_spans(docs, model).withColumn("text", clean).select(*docs.columns)


def describe(docs: DataFrame, model: Model) -> DataFrame:
    """Counts and offsets of the personal data in each document."""
    marked = with_spans(docs.select("doc_id", "text"), model).select("doc_id", "_spans")
    count = lambda kind: F.size(F.filter("_spans", lambda s: s.kind == kind)).cast("long")
    base = _named(F.filter("_spans", lambda s: s.kind < len(KINDS)))
    return marked.select(
        "doc_id", *[count(i).alias(f"n_{k[0]}") for i, k in enumerate(KINDS)], F.sha2(base.cast("binary"), 256).alias("base_sha256"), _named(F.col("_spans")).alias("spans")
    )


def document_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    docs = read(spark, folder, "documents")
    return describe(docs, fit(docs))
