"""What each stage from documents to training sequences keeps. All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(seed: int, words: int = 60) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abdeklmnorstu", k=chosen.randint(3, 9))) for _ in range(words))


def test_each_stage_removes_what_it_should_and_nothing_else(spark, tmp_path):
    passage = " ".join(prose(k, 13).capitalize() + "." for k in range(100, 105))
    item = prose(50, 12)
    texts = {
        0: prose(0),
        1: "12 34!",
        2: prose(0).rsplit(" ", 1)[0] + " other",
        3: f"{prose(3)}.\n{passage}",
        4: f"{prose(4)}.\n{passage}",
        5: passage,
        6: f"{prose(6)} {item} {prose(7)}",
        7: None,
    }
    rows = [(k, text, "xx", "web", len(text or "")) for k, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = [{0, 2, 3, 4, 5, 6}, {0, 2, 3, 4, 6}, {0, 3, 4, 6}, {0, 3, 4}, {0, 3, 4}]
    columns = docs.columns
    for (name, stage), expected in zip(corpus_pipeline.STAGES, left, strict=True):
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert {r.doc_id for r in docs.collect()} == expected, name
        if name != "packing":
            assert docs.columns == columns
            changed = {r.doc_id: r.text for r in docs.collect() if r.text != texts[r.doc_id]}
            assert changed == ({} if name == "language" else {4: f"{prose(4)}."} if 4 in expected else {}), name
    assert all(r.length > 1 for r in docs.collect())
    whole = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(map(tuple, whole.select(docs.columns).collect())) == sorted(map(tuple, docs.collect()))


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    empty.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
