"""Language of a text, word by word.

A known word counts with its log frequency in each language. An unknown word falls back to its
character n-grams: the longest length of which any is known decides, shorter ones only after it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collision_analytics.llm.text import LETTERS, Words, slices, spread

NO_LANGUAGE = "und"
_NOT_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass
class Frequencies:
    """Log frequencies per language of some hashed strings, sorted by hash."""

    hashes: np.ndarray
    logs: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each hash, whether it is known and in which row of `logs`."""
        if not len(self.hashes):
            return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.hashes[at] == hashes, at


@dataclass
class LanguageModel:
    languages: list[str]
    words: Frequencies
    grams: dict[int, Frequencies]
    """By length, longest first."""

    def log_frequencies(self, words: Words) -> np.ndarray:
        """One row per word, one column per language; zeros where not even a letter is known."""
        found, at = self.words.find(words.hashes)
        logs = np.zeros((len(found), len(self.languages)), np.float32)
        logs[found] = self.words.logs[at[found]]
        left = np.flatnonzero(~found)
        letters = np.flatnonzero((words.texts.raw & 0xC0) != 0x80)  # where a character starts
        letters = np.append(letters, len(words.texts.raw))
        first, end = np.searchsorted(letters, words.starts[left]), np.searchsorted(letters, words.ends[left])
        for length, frequencies in self.grams.items():
            counts = np.maximum(end - first - length + 1, 0)
            starts = spread(first, counts)
            known, at = frequencies.find(words.texts.hashes(letters[starts], letters[starts + length]))
            owner = np.repeat(np.arange(len(left)), counts)[known]
            hits = np.bincount(owner, minlength=len(left))
            for k in range(len(self.languages)):
                total = np.bincount(owner, frequencies.logs[at[known], k], minlength=len(left))
                logs[left, k] = total / np.maximum(hits, 1)
            keep = hits == 0
            left, first, end = left[keep], first[keep], end[keep]
        return logs


def fit(
    labelled: DataFrame, documents: int = 20_000, words: int = 100_000, grams: int = 50_000, longest: int = 4
) -> LanguageModel:
    """Learn from rows with `text` and `lang`; rows without either are left out.

    About `documents` rows are read, drawn by a hash of their text. The commonest `words` words and
    `grams` n-grams of each length up to `longest` are kept, so the model's size is bounded.
    """
    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    share = min(1.0, documents / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    split = F.explode(F.split(F.lower("text"), _NOT_LETTERS)).alias("part")
    counted = drawn.select("lang", split).where("part <> ''").groupBy("lang", "part").agg(F.count("*").alias("n"))
    counted = counted.checkpoint()
    totals = {row.lang: row.n for row in counted.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)

    def frequencies(parts: DataFrame, most: int) -> Frequencies:
        table = (
            parts.groupBy("part")
            .pivot("lang", languages)
            .agg(F.sum("n"))
            .na.fill(0)
            .orderBy(sum((F.col(f"`{x}`") for x in languages), F.lit(0)).desc(), "part")
            .limit(most)
            .toPandas()
        )
        counts = table[languages].to_numpy(np.float64) + 0.1
        hashes = Words(pa.array(table["part"], pa.string()), LETTERS).hashes
        order = np.argsort(hashes)
        return Frequencies(hashes[order], np.log(counts / counts.sum(axis=0))[order].astype(np.float32))

    if not languages:
        return LanguageModel([], Frequencies(np.empty(0, np.uint64), np.empty((0, 0))), {})

    def grams_of(length: int) -> DataFrame:
        at = F.explode(F.sequence(F.lit(1), F.length("part") - length + 1))
        longer = counted.where(F.length("part") >= length)
        return longer.select("lang", "n", "part", at.alias("at")).select(
            "lang", "n", F.col("part").substr(F.col("at"), F.lit(length)).alias("part")
        )

    return LanguageModel(
        languages,
        frequencies(counted.where("n > 1"), words),
        {n: frequencies(grams_of(n), grams) for n in range(longest, 0, -1)},
    )


def _predict(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    words = Words(texts, LETTERS)
    owners, logs = words.owners(), model.log_frequencies(words)
    total = np.column_stack([np.bincount(owners, column, minlength=len(texts)) for column in logs.T])
    best = total.argmax(axis=1)
    chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    return [model.languages[k] for k in best], chance


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """`documents` with `lang_pred` and `score`, the chance of that language against the others.

    Null texts, and texts without any letter, get `und` and the score 0, as does every text if the
    model knows no language. Columns of these two names are replaced.
    """
    kept = [c for c in documents.columns if c.lower() not in ("lang_pred", "score", "has_letter")]
    source = documents.select(*kept, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(kept.index(text))
            for start, stop in slices(texts):
                part = batch.slice(start, stop - start)
                sure = np.asarray(part.column(len(kept)).to_numpy(zero_copy_only=False), bool) & bool(model.languages)
                names, chances = [NO_LANGUAGE] * len(sure), np.zeros(len(sure))
                if sure.any():
                    found, chances = _predict(model, texts.slice(start, stop - start))
                    names = [name if ok else NO_LANGUAGE for name, ok in zip(found, sure)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(names, pa.string()), pa.array(np.where(sure, chances, 0.0))],
                    names=[*kept, "lang_pred", "score"],
                )

    return source.mapInArrow(run, f"{schema}, lang_pred string, score double")
