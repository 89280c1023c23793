"""The corpus pipeline on a small folder of made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline
from labelgraph.llm.line_dedup import drop_repeated_lines

WORDS = [f"w{i}x" for i in range(60)]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_lines string, _lines int"


def write_tables(spark, folder):
    rng = random.Random(9)
    prose = lambda k: " ".join(rng.choices(WORDS, k=k))
    texts = {i: prose(40) + " grumblax" * (i % 4 == 0) for i in range(80)}  # a made-up insult
    item = " ".join(f"question{i}" for i in range(12))
    texts |= {101: prose(50), 102: f"{prose(20)} {item}", 103: f"a line that two documents have\n{prose(30)}",
              104: f"{prose(30)}\na line that two documents have", 105: None, 106: ""}
    texts[100] = texts[101].replace("w1x", "edited")
    rows = [(i, text, "en", "s", 0, "own", 7) for i, text in texts.items()] + [(None, "no id", None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(80)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return {i for i in texts if i >= 100 or i % 4}


def test_each_stage_takes_out_what_it_should(spark, scratch):
    clean = write_tables(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    ids = lambda: {r["doc_id"] for r in docs.select("doc_id").collect()}
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:4], [set(), set(), {101}, {102}], strict=True):
        docs = stage(spark, docs, scratch).cache()
        clean -= gone
        assert ids() == clean | {None}, name
        assert docs.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString()
    texts = {r["doc_id"]: r for r in docs.collect()}
    assert "two documents" in texts[103]["text"] and "two documents" not in texts[104]["text"]
    assert texts[104]["n_chars"] == len(texts[104]["text"]) and texts[104]["n_lines"] == "own"
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == ids()


def test_lines_with_clashing_column_names(spark):
    rows = [(1, "the very same line", 5, "x", 1, "p"), (2, "the very same line\nmore", 6, "y", 2, "q")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _lines int, _doc_id string, _version int, n_dropped string")
    found = drop_repeated_lines(docs)
    assert found.columns == [*docs.columns, "n_lines"]
    assert sorted(map(tuple, found.collect())) == [(1, "the very same line", 5, "x", 1, 0, 1), (2, "more", 6, "y", 2, 1, 2)]
