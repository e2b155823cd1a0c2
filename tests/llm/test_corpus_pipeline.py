"""The stages over a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline

QUESTION = "which of the two old boats on the long river had carried more grain before the flood came"


def test_each_decision_takes_effect(spark, tmp_path):
    draw = random.Random(11)
    prose = lambda n: " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(n))
    clean = [(i, prose(120)) for i in range(30)]
    junk = [(100 + i, prose(120).replace(" ", "$$ ")) for i in range(30)]
    rows = clean + junk + [(200, clean[3][1]), (201, f"{prose(90)} {QUESTION} {prose(40)}"), (202, None), (203, "")]
    rows += [(204, prose(80) + " password=made-up-12345 " + prose(5))]
    # Without an id: a good document and one of junk.
    rows += [(None, prose(100)), (None, prose(100).replace(" ", "$$ "))]
    schema = "doc_id long, text string, lang string, source string, n_chars long, dropped string, dropped_id long, kept int"
    documents = spark.createDataFrame([(i, t, "en", "s", len(t or ""), "", 1, 0) for i, t in rows], schema)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i, _ in clean] + [(i, 0, 0) for i, _ in junk]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == documents.columns and dict(kept.dtypes) == dict(documents.dtypes)
    texts = {r.doc_id: r for r in kept.collect()}
    assert kept.count() == len(texts) and texts.pop(None).text == rows[-2][1]
    assert sorted(texts) == [i for i, _ in clean] + [204]
    assert "[secret]" in texts[204].text and "made-up" not in texts[204].text and texts[204].n_chars == len(texts[204].text)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {*texts, None}


def test_empty_tables(spark, tmp_path):
    tables = {
        "documents": "doc_id long, text string, lang string, source string, n_chars long",
        "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string",
    }
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
