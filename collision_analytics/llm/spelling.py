"""Words of a corpus grouped by spelling: a rare word one letter away from a far commoner one is its variant.

Two words one letter apart agree in two of their thirds, so words meet in cells by pairs of thirds. In a
cell, a bitset over its words says for each place and letter which words have it there. Going along a
word, its letters' bitsets, shifted by a place for letters too many or too few, narrow down two sets at
once: the words that agree so far, and those that differ in one letter so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collision_analytics.llm.text import slices

_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_LATIN_LEAD = 0xC3
"""In UTF-8, U+00C0 to U+00FF are this byte and one after it."""

COUNT_BYTES = 4 << 20
"""Texts are read in slices of so many bytes; finding the words of one takes some eighteen times its size in memory."""
CELL_WORDS = 2048
LONG = 64
"""Words of more letters share cells only with words that agree in two thirds."""


def latin_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes with a line break after each text, and where runs of letters start and end in them.

    Letters are A-Z, a-z and U+00C0 to U+00FF.
    """
    whole = pa.ListArray.from_arrays([0, len(texts)], pc.fill_null(texts, "").cast(pa.string()))
    raw = np.frombuffer(pc.binary_join(whole, "\n")[0].as_py().encode() + b"\n", np.uint8)
    letter = _LETTER[raw] | (raw == _LATIN_LEAD)
    letter[1:] |= raw[:-1] == _LATIN_LEAD
    edges = np.flatnonzero(np.diff(letter.view(np.int8), prepend=0))
    return raw, edges[::2], edges[1::2]


def count_words(documents: DataFrame, shortest: int, text: str = "text") -> DataFrame:
    """(word, n): how often each word of at least `shortest` letters occurs in all texts, A-Z in lower case.

    A word is a maximal run of A-Z, a-z and U+00C0 to U+00FF. Null texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(0), COUNT_BYTES):
                raw, starts, ends = latin_runs(batch.column(0).slice(first, last - first))
                accents = np.concatenate([[0], np.cumsum(raw == _LATIN_LEAD)])
                enough = ends - starts - (accents[ends] - accents[starts]) >= shortest
                # In Arrow's strings one begins where the last ended, so every other one is what lies between words.
                edges = np.column_stack([starts[enough], ends[enough]]).ravel().astype(np.int64)
                if len(edges):
                    lower = raw + ((raw >= 65) & (raw <= 90)) * np.uint8(32)
                    parts = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(lower))
                    counts = parts.take(pa.array(np.arange(0, len(edges) - 1, 2))).value_counts()
                    yield pa.RecordBatch.from_arrays([counts.field(0).cast(pa.string()), counts.field(1)], names=["word", "n"])

    return documents.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _in_cells(words: DataFrame, rows: int) -> DataFrame:
    """Each word in the cells where it meets all words one letter away.

    `shorter` is the length of a pair's shorter word. The first letter in which the two differ lies in one
    third of that length, from `low` on and before `high`; all pairs that differ there agree in the other
    two thirds, and one of those two words' rows finds the other.
    """
    length = F.length("word")
    third = lambda k: (F.col("shorter") * k / 3).cast("int")
    thirds = F.array(*(F.struct(third(k).alias("low"), third(k + 1).alias("high")) for k in range(3)))
    met = (
        words.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter"))
        .select("*", F.posexplode(thirds).alias("third", "letters"))
        .select("word", "n", "shorter", "third", "letters.*")
        .withColumn("agreed", F.xxhash64("shorter", "low", F.expr("left(word, low)"), F.expr("right(word, shorter - high)")))
    )
    # Larger groups are dealt out as blocks of askers against blocks of words. There is at most one such
    # group in 4 * CELL_WORDS rows, so their list is small beside the words.
    large = met.groupBy("agreed").count().where(F.col("count") > 4 * CELL_WORDS)
    blocks = F.ceil(F.col("count") / CELL_WORDS).cast("int").alias("blocks")
    met = met.join(F.broadcast(large.select("agreed", blocks)), "agreed", "left").fillna(1, ["blocks"])
    met = met.withColumn("own", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    place = lambda of, by, indexed, asked: F.struct(
        (of * F.col("blocks") + by).alias("block"), indexed.alias("indexed"), asked.alias("asked")
    )
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    as_word = F.transform(every, lambda k: place(F.col("own"), k, F.lit(True), k == F.col("own")))
    as_asker = F.transform(every, lambda k: place(k, F.col("own"), F.lit(False), F.lit(True)))
    places = F.concat(as_word, F.filter(as_asker, lambda p: p.block != F.col("own") * F.col("blocks") + F.col("own")))
    cell = F.xxhash64("agreed", "block")
    return met.select("*", F.inline(places)).select(
        # A cell holds rows of one third only, or else a pair could be found twice.
        F.when(length > LONG, cell).otherwise(3 * F.pmod(cell, F.lit(1 + rows // (3 * CELL_WORDS))) + F.col("third")).alias("cell"),
        "word",
        "n",
        "shorter",
        "low",
        F.when(F.col("high") < F.col("shorter"), F.col("high")).otherwise(F.lit(2**31 - 1)).alias("high"),
        "indexed",
        "asked",
    )


def _near_in_cell(cell: pa.Table) -> pa.Table:
    """For each asked row, how many indexed words are one letter away, and the most frequent of them."""
    cell = cell.take(pc.sort_indices(cell, [("n", "descending"), ("word", "ascending")]))
    words = cell.column("word").combine_chunks()
    shorter, low, high = (cell.column(c).to_numpy() for c in ("shorter", "low", "high"))
    indexed, asked = (np.asarray(cell.column(c)) for c in ("indexed", "asked"))
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.cumsum(sizes) - sizes

    def bits(of: np.ndarray) -> np.ndarray:
        packed = np.packbits(of, bitorder="little")
        return np.append(packed, np.zeros(-len(packed) % 8, np.uint8)).view(np.uint64)

    # One bitset for each place and letter that occur; the last one is empty.
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    slots, slot = np.unique(place << 21 | letters, return_inverse=True)
    blocks = -(-len(sizes) // 64)
    having = np.zeros((len(slots) + 1, blocks), np.uint64)
    known = indexed[owner]
    np.bitwise_or.at(having, (slot[known], owner[known] >> 6), np.uint64(1) << (owner[known] & 63).astype(np.uint64))

    def at(places: np.ndarray, letter: np.ndarray) -> np.ndarray:
        wanted = places << 21 | letter
        found = np.minimum(np.searchsorted(slots, wanted), len(slots) - 1)
        return having[np.where((places >= 0) & (slots[found] == wanted), found, len(slots))]

    ask = np.flatnonzero(asked)
    ask = ask[np.argsort(-sizes[ask], kind="stable")]
    size, low, high = sizes[ask], low[ask], high[ask]
    same = np.tile(bits(indexed), (len(ask), 1))
    replaced, added, missing = (np.zeros_like(same) for _ in range(3))
    everything = ~np.uint64(0)
    for k in range(int(size[0]) + 1 if len(size) else 0):
        # Words are sorted by length, so those that still have a letter k come first.
        open_ = int(np.searchsorted(-size, -k, side="left"))
        ended = slice(open_, int(np.searchsorted(-size, -k, side="right")))
        # A word that ends here may lack just the last letter of a longer one.
        added[ended] |= np.where(high[ended] > k, everything, np.uint64(0))[:, None] & same[ended]
        if not open_:
            break
        letter = letters[first[ask[:open_]] + k]
        places = np.full(open_, k)
        here = at(places, letter)
        differs = same[:open_] & ~here
        differs &= np.where((low[:open_] <= k) & (k < high[:open_]), everything, np.uint64(0))[:, None]
        replaced[:open_] = replaced[:open_] & here | differs
        added[:open_] = (added[:open_] | differs) & at(places + 1, letter)
        missing[:open_] = missing[:open_] & at(places - 1, letter) | differs
        same[:open_] &= here

    result = np.zeros_like(same)
    for length in np.unique(size):
        rows = size == length
        own = shorter[ask[rows]] == length  # the row that finds words as long or longer; the other finds shorter ones
        of = lambda letters_, least: bits(indexed & (sizes == letters_) & (shorter == least))
        up = replaced[rows] & of(length, length) | added[rows] & of(length + 1, length)
        result[rows] = np.where(own[:, None], up, missing[rows] & of(length - 1, length - 1))
    near = np.bitwise_count(result).sum(axis=1, dtype=np.int64)
    some = np.flatnonzero(near)
    block = (result[some] != 0).argmax(axis=1)
    value = result[some, block]
    best = block * 64 + np.bitwise_count((value & (~value + np.uint64(1))) - np.uint64(1))
    return pa.table(
        {
            "word": words.take(pa.array(ask[some])),
            "n_near": near[some],
            "near": words.take(pa.array(best)),
            "near_n": cell.column("n").combine_chunks().take(pa.array(best)),
        }
    )


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n): how many other words are one letter away, and the most frequent of them.

    `words` has distinct words and their counts `n`. One letter away means one letter put in, left out or
    replaced. Of equally frequent ones the first in code-point order counts. Words without any are left out.
    """
    rows = 6 * words.count()
    found = _in_cells(words, rows).groupBy("cell").applyInArrow(
        _near_in_cell, "word string, n_near long, near string, near_n long"
    )
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.*")


def group_variants(words: DataFrame, factor: int = 10) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for each of `words`, which have their counts `n`.

    `form` is the most frequent word one letter away if it is at least `factor` (2 or more) times as
    frequent as the word, else null. `root` is where forms lead, form after form; the word itself without one.
    """
    words = words.select("word", "n").checkpoint()
    near = near_words(words).where(F.col("word").isNotNull())
    found = words.join(near, "word", "left")
    common = F.col("near_n") >= factor * F.col("n")
    found = found.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("near")).alias("form"),
        F.when(common, F.col("near_n")).alias("form_n"),
    ).checkpoint()
    # Counts grow by `factor` from form to form, so chains are short; each pass doubles the way that roots look ahead.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    most, ahead = found.agg(F.max("n")).first()[0] or 1, 1
    while factor**ahead < most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
        ahead *= 2
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
