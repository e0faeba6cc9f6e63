"""The corpus pipeline: each stage's decisions take effect, and clean documents stay."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(spark, scratch):
    # Made-up prose with a copy, a near copy, a shared passage, a benchmark item and texts without words.
    pick = random.Random(4)
    words = ["".join(pick.choices("abcdefghij", k=6)) for _ in range(3000)]
    line = lambda n=12: " ".join(pick.choices(words, k=n))
    text = lambda: "\n".join(line() for _ in range(10))
    texts = {i: text() for i in range(40)}
    item, passage = line(30), f"{line()}\n{line()}\n{line()}"
    # The near copy differs in every other line, so no two lines in a row repeat.
    long_lines = [line(60) for _ in range(4)]
    near = [x if i % 2 else f"{x} new" for i, x in enumerate(long_lines)]
    texts |= {4: "\n".join(long_lines), 40: texts[3], 41: "\n".join(near), 42: f"{text()}\n{item}\n{text()}"}
    texts |= {43: f"{text()}\n{passage}\n{line()}", 44: f"{line()}\n{passage}\n{text()}", 50: None, 51: "", 52: "12 ?!"}
    rows = [(i, t, None if i % 9 == 0 else "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_stages_keep_clean_documents_and_drop_the_rest(spark, folder):
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = docs.checkpoint()
        left[name] = {r.doc_id for r in docs.collect()}
    everything = set(range(45))
    assert left["language"] == everything
    assert left["repeated lines"] == everything - {40}
    assert left["near duplicates"] == everything - {40, 41}
    assert left["benchmark items"] == everything - {40, 41, 42}
    before = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    changed = {r.doc_id for r in docs.collect() if r.text != before[r.doc_id]}
    assert changed == {44}
    assert docs.where("lang is null or n_chars <> length(text)").isEmpty()


def test_whole_pipeline_and_empty_tables(spark, folder, tmp_path):
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    assert {r.doc_id for r in mixed.collect()} <= set(range(45)) - {40, 41, 42}
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").collect() == []
