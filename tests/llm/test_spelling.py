"""Spelling variants against a plain comparison of all pairs. All words are made up."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from collision_analytics.llm import spelling

COLUMNS = ["word", "n", "n_near", "form", "form_n", "root"]


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts: dict[str, int], factor: int) -> set[tuple]:
    near = {w: [v for v in counts if one_letter_apart(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= factor * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}


def made_up_words() -> dict[str, int]:
    chosen, counts = random.Random(8), {}
    for length in [1, 2, 3, 5, 7, 8, 12, 30, 70]:
        for _ in range(12):
            word = "".join(chosen.choices("aabé", k=length))
            for _ in range(5):
                counts.setdefault(word, chosen.choice([1, 3, 10, 40, 200, 3000]))
                k = chosen.randrange(len(word) + 1)
                word = chosen.choice([word[:k] + word[k + 1 :] or "b", word[:k] + "a" + word[k:], word[:k] + "é" + word[k + 1 :]])
    return counts


@pytest.mark.parametrize("cell", [2048, 8])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)  # with 8, groups are dealt out in blocks
    counts = made_up_words()
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, root string")
    found = [tuple(r) for r in spelling.group_variants(words, 3).select(COLUMNS).collect()]
    assert set(found) == expected(counts, 3) and len(found) == len(counts)
    assert any(r[3] and r[3] != r[5] for r in found)


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Straße, ÉCOLE école×2 漢abc漢 x1y", None, "", "ABC\nabc", "ÿ" * 50_000, "abc"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(2)
    plain = Counter()
    for text in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        plain.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", lower) if len(w) >= 3)
    assert {r.word: r.n for r in spelling.count_words(rows, 3).collect()} == plain


def test_no_words_have_no_variants(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).collect() == []
    one = spark.createDataFrame([("only", 5)], "word string, n long")
    assert [tuple(r) for r in spelling.group_variants(one).select(COLUMNS).collect()] == [("only", 5, 0, None, None, "only")]


def test_counting_a_slice_of_texts_takes_little_memory():
    texts = pa.array(["some words " * 100] * (spelling.COUNT_BYTES // 1100))
    tracemalloc.start()
    spelling.latin_runs(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100_000_000
