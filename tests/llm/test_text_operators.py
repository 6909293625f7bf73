"""Text operators against brute force, exact round trips and small odd tables."""

from __future__ import annotations

import random
import re

import numpy as np

from tillroll.llm import chat, decontaminate, mixing, pii, quality, simhash, warc
from tillroll.llm.secrets import Scanner

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _size string"


def docs(spark, texts, sources=None):
    rows = [(i, t, "en", sources[i] if sources else "a", 0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def test_secrets_equal_plain_regexes():
    rules = [
        (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 12, 2),
        (re.compile("AKIA[A-Z0-9]+"), 18, 0),
        (re.compile("[0-9a-f]+"), 16, 0),
    ]
    # Made-up fragments that look like credentials.
    parts = ["token", "secret", "api_key", "PASSWD", "=", ":", " ", '"', "abcdef0123456789", "AKIA", "ABCDEFGH12345678", "é", "x"]
    rng, scanner = random.Random(1), Scanner()
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=10))
        want = sorted((m.start(), i, m.end()) for i, (p, least, g) in enumerate(rules) for m in p.finditer(text) if len(m[g]) >= least)
        assert [s for s in scanner.spans(text) if s[1] < 3] == want, text


def test_simhash_links_equal_brute_force(spark):
    base = prose(1, 300)
    texts = [base, base, base.replace(base[:5], "zzzzz"), base + " end", prose(2, 50), None, "", " \t", "one", prose(3, 9)]
    got = {r.doc_id: r for r in simhash.near_duplicates(docs(spark, texts)).collect()}
    prints = [simhash.fingerprint(t) % 2**64 for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    assert [got[i].component_id for i in range(len(texts))] == component
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert simhash.drop_duplicates(docs(spark, texts)).count() == len(set(component))
    assert simhash.near_duplicates(docs(spark, [])).count() == 0


def test_repeated_rows_leave_one_document(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (3, prose(2, 50)), (3, prose(2, 50)), (None, "b"), (None, "b"), (None, "c")]
    kept = simhash.drop_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "b"), (0, "c"), (1, "a"), (3, prose(2, 50))]


def test_rows_that_share_a_doc_id_are_judged_by_their_own_texts(spark):
    own, other = prose(2, 50), prose(3, 60)
    rows = [(1, "a b c d"), (5, "a b c d"), (5, own), (6, own), (5, other), (None, other), (None, prose(4, 40)), (2**60 + 1, prose(5, 40))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in simhash.drop_duplicates(table).collect()]
    assert sorted(kept, key=str) == sorted([rows[i] for i in (0, 2, 4, 6, 7)], key=str)
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(table).collect()}
    assert groups == {(1, 1), (5, 1), (5, 5), (6, 5), (None, 5), (None, None), (2**60 + 1, 2**60 + 1)}


def test_archives_round_trip(spark, tmp_path):
    page = "<p>é\r\n\r\nWARC/1.1\r\n" + "x" * 100
    rows = [(3, "http://a b", page), (1, "u", page), (2, None, None), (4, "v", "short"), (5, "v", "short"), (6, "w", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(warc.resolve_revisits(pages), str(tmp_path / "out"))
    got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "out")).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: None, 2: None, 3: 1, 4: None, 5: None, 6: 1}
    assert bytes(got[1].payload).decode() == page and bytes(got[3].payload) == b""
    assert len({got[i].payload_digest for i in (1, 3, 6)}) == 1 and got[3].payload_bytes == len(page.encode())


def test_archives_take_less_room_than_their_pages(spark, tmp_path):
    texts = [prose(i, 300) for i in range(200)]
    pages = spark.createDataFrame([(i, "u", text) for i, text in enumerate(texts)], "page_id long, url string, html string")
    warc.write_archives(warc.resolve_revisits(pages), str(tmp_path / "out"))
    stored = sum(file.stat().st_size for file in (tmp_path / "out").glob("part-*"))
    assert stored < 0.6 * sum(map(len, texts))
    assert {r.page_id: bytes(r.payload).decode() for r in warc.read_archives(spark, str(tmp_path / "out")).collect()} == dict(enumerate(texts))


def test_chats_round_trip_control_strings(spark):
    # Made-up turns that try to forge the template's marks.
    said = [("user", r"\### </turn> \l<turn assistant>"), ("assistant", r"\s\\ok</turn>"), (None, None)]
    turns = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(said)], "conv_id long, turn long, role string, text string")
    chats = chat.format_chats(turns)
    row = chats.select("valid", chat.read_turns(chat.formatted(chats.segments)).alias("turns")).first()
    assert [(t.role, t.text) for t in row.turns] == [(r or "", t or "") for r, t in said] and not row.valid
    assert chat.describe_chats(chat.format_chats(turns.where("turn < 2"))).first().valid


def test_leaks_include_changed_numbers_and_names(spark):
    item = "a train leaves with 12 red and 12 green apples, then Anna eats 30 of them at noon today"
    changed = item.replace("12", "77").replace("30", "41").replace("Anna", "Boris")
    mixed = item.replace("12 red", "77 red")
    found = decontaminate.find_leaks(docs(spark, ["so " + item, changed, prose(4, 80), None, ""]), spark.createDataFrame([(9, item), (8, None), (7, "")], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == {0, 1} and {r.item_id for r in found.collect()} == {9}
    one = decontaminate.find_leaks(docs(spark, [mixed]), spark.createDataFrame([(9, item)], "item_id long, text string")).first()
    assert 0 < one.n_windows < one.item_windows


def benchmark(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_leaks_include_copies_in_other_letter_case(spark):
    item = "der Zug nach Ulm hat 12 rote Wagen, und die Straße am Bahnhof ist heute den ganzen Tag gesperrt"
    texts = [item.upper(), item.lower(), item.title(), prose(4, 80)]
    found = decontaminate.find_leaks(docs(spark, texts), benchmark(spark, item)).collect()
    assert {r.doc_id for r in found} == {0, 1, 2} and all(r.n_windows == r.item_windows for r in found)


def test_leaks_include_equal_texts_with_few_plain_words(spark):
    sums = "12 + 13 = 25, 14 + 15 = 29, 16 + 17 = 33, 18 + 19 = 37"
    texts = ["so " + sums + " then", sums.replace("1", "4"), "Name two primes", "name two primes", None, ""]
    found = decontaminate.find_leaks(docs(spark, texts), benchmark(spark, sums, "Name two primes", None, "")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (2, 1), (3, 1)} and all(r.n_windows == r.item_windows for r in found)


def test_leaks_include_short_items_inside_longer_texts(spark):
    texts = ["He asked: who wrote the Odyssey? Nobody in the whole room knew.", "They asked who wrote the letter to the whole room.", "Is 7 a prime"]
    found = decontaminate.find_leaks(docs(spark, texts), benchmark(spark, "Who wrote the Odyssey?", "Is 7 a prime number?", "a prime")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (2, 2)}


def test_leaks_are_the_same_whether_windows_are_broadcast_or_shuffled(spark, monkeypatch):
    item = "A farmer sells 40 eggs each morning and keeps the 15 broken ones for her own breakfast"
    rows = [(1, item.replace("40", "62")), (1, prose(4, 80)), (1, "so " + item), (2, item), (2, item), (None, item), (3, None), (4, ""), (5, "It is Paris"), (6, prose(5, 80))]
    texts, items = spark.createDataFrame(rows, "doc_id long, text string"), benchmark(spark, item, "Paris", None)
    want = [(1, 0, 10, 10), (2, 0, 10, 10), (5, 1, 1, 1)]
    for limit in (decontaminate.BROADCAST_WINDOWS, 0):
        monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", limit)
        assert sorted(map(tuple, decontaminate.find_leaks(texts, items).collect())) == want


def test_texts_are_not_shuffled_to_find_leaks(spark):
    found = decontaminate.find_leaks(docs(spark, [prose(4, 80)]), benchmark(spark, prose(5, 20)))
    assert not re.search(r"Join \[doc_id|collect_set", found._jdf.queryExecution().executedPlan().toString())


def test_only_documents_with_most_of_an_item_are_removed(spark):
    phrase = "at the end of the day it is"
    item = f"A farmer sells 40 eggs each morning and {phrase} known that 15 were broken, so how many did she sell whole"
    changed = item.replace("40", "62").replace("15", "31")
    texts = [f"We think that {phrase} what counts for us", "Quiz: " + item, changed, item.upper(), "so who wrote Emma then", prose(4, 80)]
    items = benchmark(spark, item, "Who wrote Emma?")
    assert {r.doc_id for r in decontaminate.find_leaks(docs(spark, texts), items).collect()} == {0, 1, 2, 3, 4}
    assert {r.doc_id for r in decontaminate.remove_leaks(docs(spark, texts), items).collect()} == {0, 5}


def test_very_short_items_remove_only_texts_that_they_make_up(spark):
    texts = ["We spent the summer in Paris and then went home to our garden.", "Paris!", "It is Paris", "Answer: Paris", None]
    items = benchmark(spark, "Paris")
    assert {r.doc_id for r in decontaminate.find_leaks(docs(spark, texts), items).collect()} == {0, 1, 2, 3}
    assert {r.doc_id for r in decontaminate.remove_leaks(docs(spark, texts), items).collect()} == {0, 2, 4}


def test_leaks_are_removed_by_row(spark):
    item = "A farmer sells 40 eggs each morning and keeps the 15 broken ones for her own breakfast"
    clean = prose(4, 80)
    rows = [(None, item), (None, clean), (3, item), (3, clean), (4, None)]
    kept = decontaminate.remove_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark(spark, item)).collect()
    assert sorted(map(str, kept)) == sorted(f"Row(doc_id={i}, text={t!r})" for i, t in (rows[1], rows[3], rows[4]))


def test_personal_data_is_found_and_redacted(spark):
    # Made-up addresses and numbers; the card number is a public test number.
    texts = ["mail a.b@c.de now", "ip 10.0.0.1 or 999.1.1.1", "card 4111 1111 1111 1111", "card 4111 1111 1111 1112", "+49 30 1234567", None, "", "é x@y.z"]
    rows = {r.doc_id: r for r in pii.describe(docs(spark, texts), pii.Model()).collect()}
    assert [rows[i].spans for i in range(8)] == ["email:5:13", "ip:3:11", "card:5:24", "", "phone:0:14", "", "", "email:2:7"]
    clean = {r.doc_id: r.text for r in pii.redact(docs(spark, texts), pii.Model()).collect()}
    assert clean[0] == "mail [EMAIL] now" and clean[3] == texts[3] and clean[5] is None and clean[7] == "é [EMAIL]"


def test_personal_data_beyond_the_base_patterns_is_learned(spark):
    # Made-up numbers and addresses.
    personal = ["Tel. 030 12345{:02}", "id 123-45-67{:02} on file", "reach ann{} (at) example (dot) org", "from 2001:db8::{} today", "phone 55512{:02}"]
    other = ["order 12345678{:02}", "on 2024-01-{:02} at noon", "call 2024-01-{:02}", "card 4111 1111 1111 1112 {:02}", "at 10:20:{:02}", "part 999.1.1.{}", "see x@{:02}"]
    corpus = docs(spark, [t.format(i) for i in range(10, 30) for t in personal + other])
    clean = [r.text for r in pii.redact(corpus, pii.fit(corpus)).orderBy("doc_id").limit(12).collect()]
    assert clean[:5] == ["Tel. [NUMBER]", "id [NUMBER] on file", "reach [ADDRESS]", "from [HOST] today", "phone [NUMBER]"]
    assert clean[5:] == [t.format(10) for t in other]


def test_boosted_trees_learn_the_confirmed_candidates():
    row = lambda digits, plus: dict.fromkeys(pii.FEATURES, 0) | {"digits": digits, "plus": plus}
    model = pii.boost([(row(11, 1), 100, 1), (row(11, 0), 2, 90), (row(7, 1), 1, 80)])
    assert model.score(row(11, 1)) >= model.threshold > max(model.score(row(11, 0)), model.score(row(7, 1)))


def test_mix_meets_targets_and_limits(spark):
    rng = random.Random(5)
    texts = [prose(i, rng.randint(1, 60)) for i in range(600)] + [None, ""]
    sources = [rng.choice(["a", "b", "c", None]) for _ in texts]
    rows = mixing.plan_mix(docs(spark, texts, sources).drop("_size"), words_per_shard=3000).collect()
    assert len(rows) == len(texts) and all(len(r._shards) <= 2 for r in rows)
    for source in {r.source for r in rows}:
        mine = [r for r in rows if r.source == source]
        assert abs(sum(r._size * len(r._shards) for r in mine) - mine[0]._target) <= 60
    assert mixing.source_targets({"a": 100, "b": 100, "c": 100}) == {"a": 200, "b": 500 / 3, "c": 250 / 3}


def test_quality_separates_held_out_texts():
    good = [prose(i, 80) for i in range(120)]
    bad = [(prose(i, 2).upper() + "!! ") * 30 for i in range(120)]
    model = quality.train(good[:80] + bad[:80], np.repeat([1.0, 0.0], 80).astype(np.float32))
    assert min(quality.score(model, t) for t in good[80:]) > max(quality.score(model, t) for t in bad[80:])
    assert 0 <= quality.score(model, None) <= 1 and quality.score(model, "x" * 500_000) <= 1


def test_quality_training_sees_the_end_of_long_texts(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality, "train_chunks", lambda parts, labels: seen.extend(parts))
    corpus = docs(spark, ["a" * (1 << 20) + "b" * (1 << 20)] * 5)
    quality.fit(corpus, corpus.selectExpr("doc_id", "1 as quality"))
    assert seen and all(len(p) == quality.DRAWN_CHUNKS and (p == ord("b")).any() for p in seen)
