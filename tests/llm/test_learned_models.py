"""Models learned from made-up texts: their trees, and languages told apart by unseen words."""

from __future__ import annotations

import random

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from collision_analytics.llm import language, quality

SYLLABLES = {"aa": ["ka", "mo", "ti", "ru"], "bb": ["sch", "ein", "gut", "erk"], "cc": ["по", "ди", "на", "ре"]}


def made_up_word(chosen: random.Random, lang: str, syllables: int) -> str:
    return "".join(chosen.choices(SYLLABLES[lang], k=syllables))


def test_flat_trees_score_as_the_model_does_and_tell_unseen_texts_apart(spark, monkeypatch):
    models = []

    class Kept(GBTClassifier):
        def fit(self, rows):
            models.append(super().fit(rows))
            return models[-1]

    monkeypatch.setattr(quality, "GBTClassifier", Kept)
    chosen, rows = random.Random(4), []
    for k in range(600):
        good = k % 2
        words = [made_up_word(chosen, "aa", chosen.randint(1, 5)) for _ in range(chosen.randint(5, 80))]
        # Poor texts have many marks or shout; one in 20 labels is wrong.
        text = " ".join(words) + "." if good else " ".join(w.upper() if k % 4 else f"{w} #$%" for w in words)
        rows.append((k, text, good if chosen.random() > 0.05 else 1 - good, good))
    texts = spark.createDataFrame(rows, "doc_id long, text string, label int, truth int")
    statistics = quality.text_statistics(texts).checkpoint()
    labelled = statistics.join(texts.where("doc_id < 400").select("doc_id", "label"), "doc_id")
    trees = quality.fit(labelled, trees=6)
    assert len(trees.roots) == 6 and len(trees.feature) > 6
    own = models[0].transform(statistics.select("doc_id", array_to_vector("statistics").alias("features")))
    own = own.select("doc_id", vector_to_array("probability")[1].alias("own"))
    found = quality.score(statistics, trees).join(own, "doc_id").join(texts, "doc_id").collect()
    assert len(found) == 600 and np.allclose([r.score for r in found], [r.own for r in found], atol=1e-9)
    unseen = [(r.score >= 0.5) == bool(r.truth) for r in found if r.doc_id >= 400]
    assert np.mean(unseen) > 0.95


def test_unseen_words_are_judged_by_their_letters(spark):
    chosen, rows = random.Random(6), []
    for k in range(240):
        lang = list(SYLLABLES)[k % 3]
        rows.append((k, " ".join(made_up_word(chosen, lang, 3) for _ in range(20)), lang))
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == list(SYLLABLES)
    # Words of five syllables were never seen, so only their n-grams count.
    unseen = [(k, made_up_word(chosen, lang, 5), lang) for k, lang in enumerate([*SYLLABLES] * 20)]
    found = language.identify(spark.createDataFrame(unseen, "doc_id long, text string, lang string"), model)
    assert found.where((F.col("lang_pred") != F.col("lang")) | (F.col("score") < 0.5)).count() == 0


def test_known_words_outweigh_their_letters(spark):
    rows = [("schein schein schein schein", "aa")] * 5 + [("scheint scheine scheiner scheinst gutschein", "bb")] * 5
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([("schein",), ("scheinerst",)], "text string")
    assert [r.lang_pred for r in language.identify(asked, model).collect()] == ["aa", "bb"]
