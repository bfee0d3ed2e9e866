"""Repeated passages against a plain comparison of all sentences. All texts are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from collision_analytics.llm import line_chunks


def sentence(chosen: random.Random) -> str:
    return " ".join("".join(chosen.choices("abcdefgh", k=5)) for _ in range(chosen.randint(3, 22))) + "."


def shared_with_earlier(texts: list[list[str]]) -> list[list[str]]:
    """Each text without the longest runs of 50 words and more that one earlier text has."""
    left = []
    for k, own in enumerate(texts):
        gone = set()
        for other in texts[:k]:
            for a in range(len(own)):
                for b in range(len(other)):
                    n = 0
                    while a + n < len(own) and b + n < len(other) and own[a + n] == other[b + n]:
                        n += 1
                    if sum(len(s.split()) for s in own[a : a + n]) >= line_chunks.PASSAGE_WORDS:
                        gone |= set(range(a, a + n))
        left.append([s for i, s in enumerate(own) if i not in gone])
    return left


def test_passages_go_as_a_plain_comparison_says(spark):
    chosen = random.Random(12)
    passages = [[sentence(chosen) for _ in range(chosen.randint(1, 9))] for _ in range(15)]
    texts = []
    for _ in range(60):
        parts = [chosen.choice(passages) if chosen.random() < 0.4 else [sentence(chosen)] for _ in range(6)]
        texts.append([s for part in dict.fromkeys(map(tuple, parts)) for s in part])
    rows = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = line_chunks.remove_repeated_chunks(rows).orderBy("doc_id").collect()
    assert [r.text.split() for r in found] == [" ".join(t).split() for t in shared_with_earlier(texts)]


def test_columns_may_have_any_name_and_results_be_filtered(spark):
    names = ["key", "row", "units", "chunks", "_copies", "said"]
    text = " ".join(sentence(random.Random(k)) for k in range(12))
    rows = spark.createDataFrame([(k, text, *names) for k in (None, 1, 2)], "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    found = line_chunks.remove_repeated_chunks(rows)
    assert found.columns == [*rows.columns, "removed_lines"]
    assert {(r.doc_id, r.text == text, *r[2:8]) for r in found.collect()} == {(None, True, *names), (1, True, *names), (2, False, *names)}
    assert [r.doc_id for r in found.where("trim(text) = ''").collect()] == [2]


def test_sentences_end_at_stops_and_are_cut_without_a_pattern(spark):
    chosen = random.Random(5)
    texts = ["".join(chosen.choices(["a", "é", " ", ".", "!", "?", "。", "！", "？", "\n", "\r"], k=40)) for _ in range(300)]
    pattern = r"(?:[^.!?。！？]|[.!?](?! ))*(?:[.!?] |[。！？])?"
    said = [[(i, s) for i, line in enumerate(t.split("\n")) for s in re.findall(pattern, line) if s.strip(" ")] for t in texts]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string").select("k", line_chunks._sentences(F.col("text")).alias("found"))
    assert [[tuple(u) for u in r.found] for r in rows.orderBy("k").collect()] == said
    assert "regexp" not in rows._jdf.queryExecution().executedPlan().toString()
