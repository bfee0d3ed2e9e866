"""Finding test items inside training documents with suffix arrays.

Each task sorts the suffixes of its documents' words and looks every window of every test item up by
binary search. Neighbouring windows join to the longest verbatim matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collision_analytics.llm.text import LETTERS_AND_DIGITS, Words, slices, spread

WINDOW = 10
SHARD_BYTES = 2 << 20
"""Each suffix array covers documents of about this many bytes."""
BLOCK_CHARS = 4_000_000
"""Test items are looked up in blocks of about this many characters; each block is one more pass."""


class _Windows:
    """All windows of some test items: their words' hashes, which item each is from and where it starts."""

    def __init__(self, ids: list[str | None], texts: list[str | None], length: int):
        words = Words(pa.array(texts, pa.string()), LETTERS_AND_DIGITS)
        counts = np.where(words.counts >= length, words.counts - length + 1, np.minimum(words.counts, 1))
        self.ids = ids
        self.item = np.repeat(np.arange(len(ids)), counts)
        self.start = spread(np.zeros(len(ids), np.int64), counts)
        self.length = np.minimum(words.counts, length)[self.item]
        padded = np.append(words.hashes, np.zeros(length, np.uint64))
        self.words = padded[(words.first[self.item] + self.start)[:, None] + np.arange(length)]


def _suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the `depth` words that follow; the sorted length doubles each time."""
    rank, sorted_words = np.unique(words, return_inverse=True)[1].astype(np.uint64), 1
    while True:
        step = min(sorted_words, depth - sorted_words)
        later = np.append(rank[step:], np.zeros(step, np.uint64))[: len(rank)]
        pairs = (rank << np.uint64(32)) | later
        order = np.argsort(pairs)
        sorted_words += step
        if sorted_words >= depth:
            return order
        rank[order] = np.cumsum(np.append(0, np.diff(pairs[order]) != 0)).astype(np.uint64)


def _search(words: np.ndarray, order: np.ndarray, queries: np.ndarray, lengths: np.ndarray, after: bool) -> np.ndarray:
    """For each query, how many suffixes come before it, or `after` if those it begins count too."""
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(order))
    width = np.arange(queries.shape[1])
    while (open_ := low < high).any():
        middle = (low + high) // 2
        found = words[order[np.minimum(middle, len(order) - 1)][:, None] + width]
        differs = (found != queries) & (width < lengths[:, None])
        first = differs.argmax(axis=1)[:, None]
        less = np.take_along_axis(found, first, 1)[:, 0] < np.take_along_axis(queries, first, 1)[:, 0]
        less = np.where(differs.any(axis=1), less, after)
        low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
    return low


def _matches(found: Words, windows: _Windows) -> tuple[np.ndarray, ...]:
    """(document, item, start, length) of every longest match, by document."""
    # A word that no window has follows each document, so that no match runs on into the next.
    words = np.insert(found.hashes, found.first[1:], np.uint64(0))
    first = found.first[:-1] + np.arange(len(found.counts))
    depth = windows.words.shape[1]
    order = _suffix_array(words, depth)
    words = np.append(words, np.zeros(depth, np.uint64))
    low = _search(words, order, windows.words, windows.length, after=False)
    ahead = words[order[np.minimum(low, len(order) - 1)][:, None] + np.arange(depth)]
    there = np.flatnonzero(
        (low < len(order)) & ((ahead == windows.words) | (np.arange(depth) >= windows.length[:, None])).all(axis=1)
    )
    counts = _search(words, order, windows.words[there], windows.length[there], after=True) - low[there]
    place, window = order[spread(low[there], counts)], np.repeat(there, counts)
    item, diagonal, length = windows.item[window], place - windows.start[window], windows.length[window]
    along = np.lexsort((place, diagonal, item))
    place, item, diagonal, length = place[along], item[along], diagonal[along], length[along]
    begins = np.ones(len(place), bool)
    begins[1:] = (np.diff(item) != 0) | (np.diff(diagonal) != 0) | (np.diff(place) != 1)
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(place)) - 1 if len(starts) else starts
    document = np.searchsorted(first, place[starts], side="right") - 1
    by_document = np.argsort(document, kind="stable")
    size = place[ends] - place[starts] + length[ends]
    return tuple(x[by_document] for x in (document, item[starts], place[starts] - first[document], size))


_MATCH = "struct<item: string, start: bigint, length: bigint>"


def find_matches(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", window: int = WINDOW
) -> DataFrame:
    """`documents` with `n_words`, `n_hit` and `matches`, the longest verbatim matches with test items.

    Words are runs of ASCII letters, digits and characters outside ASCII, with A-Z lower-cased. A match
    has at least `window` words, or all words of a shorter item. `n_hit` counts the document's words in
    any match. Null texts have no words, items without words match nothing, and the match of an item
    without an id has none. Columns of these names are replaced.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col("text").alias("text")).where("text <> ''")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    kept = [c for c in documents.columns if c.lower() not in ("n_words", "n_hit", "matches", "found")]
    result = documents.select(*kept, F.lit(0).cast("long").alias("n_words"), F.array().cast(f"array<{_MATCH}>").alias("matches"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        windows = spark.sparkContext.broadcast(_Windows([r.item for r in rows], [r.text for r in rows], window))
        result = _look_up(result, windows, text).withColumn("matches", F.concat("matches", "found")).drop("found")
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m.start.alias("a"), (m.start + m.length).alias("b"))))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("hit")),
        lambda so_far, m: F.struct(
            F.greatest(so_far.upto, m.b).alias("upto"),
            (so_far.hit + F.greatest(F.lit(0).cast("long"), m.b - F.greatest(so_far.upto, m.a))).alias("hit"),
        ),
        lambda so_far: so_far.hit,
    )
    return result.select(*kept, "n_words", covered.alias("n_hit"), "matches")


def _look_up(documents: DataFrame, windows, text: str) -> DataFrame:
    names = documents.columns
    at, count_at = names.index(text), names.index("n_words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(at), SHARD_BYTES):
                part = batch.slice(start, stop - start)
                words = Words(part.column(at), LETTERS_AND_DIGITS)
                owner, item, begin, length = _matches(words, windows.value)
                ids = pa.array(windows.value.ids, pa.string()).take(pa.array(item))
                found = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner, np.arange(part.num_rows + 1)), pa.int32()),
                    pa.StructArray.from_arrays([ids, pa.array(begin), pa.array(length)], ["item", "start", "length"]),
                )
                columns = [*part.columns, found]
                columns[count_at] = pa.array(words.counts)
                yield pa.RecordBatch.from_arrays(columns, names=[*names, "found"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(run, f"{schema}, found array<{_MATCH}>")
