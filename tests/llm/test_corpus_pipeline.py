"""The whole corpus pipeline on a small made-up folder of tables."""

from __future__ import annotations

import random

import corpus_pipeline

QUESTION = "A farmer sells 40 eggs each morning and keeps the 15 broken ones for her own breakfast"


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def test_each_stage_drops_or_changes_only_what_it_should(spark, tmp_path):
    good = {i: prose(i) for i in range(100)}
    junk = {i: (prose(i, 2).upper() + "!! ") * 30 for i in range(100, 200)}
    good |= {90: good[1], 91: prose(91) + " " + QUESTION, 92: prose(92) + " write to ann@example.org"}  # a made-up address
    rows = [(i, text, "en", "ab"[i % 2], len(text)) for i, text in (good | junk).items()]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, int(i < 100)) for i in range(200)], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, QUESTION), (2, good[3][:5])], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    docs = tables["documents"]
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert docs.columns == tables["documents"].columns
    assert kept["quality"].keys() == good.keys()
    assert kept["near_duplicates"].keys() == good.keys() - {90}
    assert kept["decontamination"].keys() == good.keys() - {90, 91}
    assert kept["personal_data"][92] == prose(92) + " write to [EMAIL]" and kept["personal_data"][3] == good[3]
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in mixed.select("doc_id").collect()} <= kept["personal_data"].keys() and mixed.count() > 0
