"""SentencePiece ids of whole texts, for vocabularies made by merging.

A text starts as single characters. Its agenda holds every pair of neighbours that makes a piece of the
vocabulary; the best-scored pair, and of equal ones the leftmost, becomes one symbol, until no pair is
left. No piece reaches over two characters that stand side by side in no piece, so texts are cut there.
Each distinct part of a batch is worked out once, and parts of like length take their steps together.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from collision_analytics.llm.text import slices, spread

BATCH_BYTES = 4 << 20
WIDEST = 512
"""Longer parts have an agenda of their own each."""
_NEVER = np.iinfo(np.int32).max


class MergeVocabulary:
    """A SentencePiece model that merges pairs and spells unknown characters as bytes."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        ids = range(self.library.get_piece_size())
        special = lambda i: any(
            kind(i) for kind in (self.library.is_control, self.library.is_unknown, self.library.is_byte, self.library.is_unused)
        )
        pieces = {self.library.id_to_piece(i): i for i in ids if not special(i)}
        self.bytes = {int(self.library.id_to_piece(i)[3:-1], 16): i for i in ids if self.library.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError(f"{path} has no pieces for single bytes")
        letters = sorted(set("".join(pieces)))
        # Symbols are piece ids; letters that are no piece themselves come after them.
        symbols = pieces | {c: len(ids) + k for k, c in enumerate(c for c in letters if c not in pieces)}
        self._spelled = [[i] for i in ids] + [self._spell(c) for c in letters if c not in pieces]
        self.symbol_of = np.full(0x110000, -1, np.int32)
        self.symbol_of[[ord(c) for c in letters]] = [symbols[c] for c in letters]

        scores = sorted({-self.library.get_score(i) for i in pieces.values()})
        order = {score: k for k, score in enumerate(scores)}
        pairs = {}
        for piece, i in pieces.items():
            for k in range(1, len(piece)):
                if piece[:k] in symbols and piece[k:] in symbols:
                    pairs[symbols[piece[:k]], symbols[piece[k:]]] = (order[-self.library.get_score(i)], i)
        self.pairs = pairs
        keys = np.array([(a << 32) | b for a, b in pairs], np.int64)
        by_key = np.argsort(keys)
        self._keys = np.append(keys[by_key], np.iinfo(np.int64).max)
        self._found = np.append(np.array(list(pairs.values()), np.int32)[by_key], [[_NEVER, -1]], axis=0)

        joined = sorted({piece[k : k + 2] for piece in pieces for k in range(len(piece) - 1)})
        inner = sorted(set("".join(joined)))
        self._group = np.zeros(0x110000, np.int16)
        self._group[[ord(c) for c in inner]] = np.arange(1, len(inner) + 1)
        self._joined = np.zeros((len(inner) + 1, len(inner) + 1), bool)
        for a, b in joined:
            self._joined[self._group[ord(a)], self._group[ord(b)]] = True

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pair of symbols, the place of its piece in score order and that piece."""
        keys = (left.astype(np.int64) << 32) | right
        at = np.searchsorted(self._keys, keys)
        at[self._keys[at] != keys] = len(self._keys) - 1
        return self._found[at, 0], self._found[at, 1]

    def _merge_together(self, symbols: np.ndarray) -> None:
        """Merges each row of symbols in place; what a merge uses up becomes -1, as the row's ends are."""
        rows, width = symbols.shape
        flat = symbols.reshape(-1)
        after = np.arange(1, flat.size + 1, dtype=np.int32)
        before = after - 2
        order = np.full((rows, width), _NEVER, np.int32)
        piece = np.full(flat.size, -1, np.int32)
        real = np.flatnonzero((flat[:-1] >= 0) & (flat[1:] >= 0))
        order.reshape(-1)[real], piece[real] = self._pair(flat[real], flat[real + 1])
        places, live = order.reshape(-1), np.arange(rows)
        while len(live):
            best = live * width + (order if len(live) == rows else order[live]).argmin(axis=1)
            some = places[best] < _NEVER
            live, left = live[some], best[some]
            right = after[left]
            following, previous = after[right], before[left]
            flat[left], flat[right] = piece[left], -1
            places[right] = _NEVER
            after[left], before[following] = following, left
            # A row starts and ends with -1, which pairs with nothing.
            places[left], piece[left] = self._pair(flat[left], flat[following])
            places[previous], piece[previous] = self._pair(flat[previous], flat[left])

    def _merge_alone(self, symbols: np.ndarray) -> None:
        """The same for one long part, in place."""
        flat, count = symbols.tolist(), len(symbols)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        agenda = [(*self.pairs[pair], k, pair) for k, pair in enumerate(zip(flat, flat[1:])) if pair in self.pairs]
        agenda = [(order, k, piece, pair) for order, piece, k, pair in agenda]
        heapq.heapify(agenda)
        while agenda:
            _, left, piece, pair = heapq.heappop(agenda)
            right = after[left]
            if right >= count or (flat[left], flat[right]) != pair:
                continue
            flat[left], flat[right] = piece, -1
            after[left] = following = after[right]
            if following < count:
                before[following] = left
            for a, b in ((before[left], left), (left, following)):
                if a >= 0 and b < count and (pair := (flat[a], flat[b])) in self.pairs:
                    order, piece = self.pairs[pair]
                    heapq.heappush(agenda, (order, a, piece, pair))
        symbols[:] = flat

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text's begin."""
        texts = [self.library.normalize(text) for text in texts]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        whole = "".join(texts)
        letters = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        if not len(letters):
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        group = self._group[letters]
        cut = np.ones(len(letters), bool)
        cut[1:] = ~self._joined[group[:-1], group[1:]]
        first_letter = np.cumsum(sizes) - sizes
        cut[first_letter[sizes > 0]] = True

        starts = np.flatnonzero(cut)
        lengths = np.diff(starts, append=len(letters))
        width = 1 + (letters >= 0x80).astype(np.int64) + (letters >= 0x800) + (letters >= 0x10000)
        edges = np.concatenate([[0], np.cumsum(width)])[np.append(starts, len(letters))]
        parts = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(edges), pa.py_buffer(whole.encode()))
        part = np.asarray(parts.dictionary_encode().indices, np.int64)
        where = np.empty(part.max() + 1, np.int64)
        where[part[::-1]] = np.arange(len(part))[::-1]
        own_starts, own_lengths = starts[where], lengths[where]

        own_letters = letters[spread(own_starts, own_lengths)]
        symbols = self.symbol_of[own_letters]
        unknown = symbols < 0
        distinct, which = np.unique(own_letters[unknown], return_inverse=True)
        symbols[unknown] = len(self._spelled) + which
        begins = np.cumsum(own_lengths) - own_lengths
        low = 1
        for high in [1 << k for k in range(2, WIDEST.bit_length())]:
            some = np.flatnonzero((own_lengths > low) & (own_lengths <= high))
            for rows in np.array_split(some, -(-len(some) * high // (1 << 20)) or 1):
                at = spread(begins[rows], own_lengths[rows])
                table = np.full((len(rows), high + 2), -1, np.int32)
                inside = np.repeat(np.arange(len(rows)) * (high + 2) + 1, own_lengths[rows]) + at - np.repeat(begins[rows], own_lengths[rows])
                table.reshape(-1)[inside] = symbols[at]
                self._merge_together(table)
                symbols[at] = table.reshape(-1)[inside]
            low = high
        for k in np.flatnonzero(own_lengths > WIDEST):
            self._merge_alone(symbols[begins[k] : begins[k] + own_lengths[k]])

        # From symbols to ids, then from distinct parts to all parts, then to texts.
        spelled = self._spelled + [self._spell(chr(c)) for c in distinct.tolist()]
        counts = np.append(np.fromiter(map(len, spelled), np.int64, len(spelled)), 0)
        per_part = np.add.reduceat(counts[symbols], begins)
        values, left = np.fromiter(chain.from_iterable(spelled), np.uint32), symbols[symbols >= 0]
        values = values[spread((np.cumsum(counts) - counts)[left], counts[left])]
        first = np.cumsum(per_part) - per_part
        ids = values[spread(first[part], per_part[part])]
        ends = np.concatenate([[0], np.cumsum(per_part[part])])
        at_text = np.searchsorted(starts, np.append(first_letter, len(letters)))
        return ids, ends[at_text]

    def _spell(self, letter: str) -> list[int]:
        return [self.bytes[b] for b in letter.encode()]


@lru_cache(maxsize=2)
def _loaded(path: str) -> MergeVocabulary:
    return MergeVocabulary(path)


def _library_ids(library: SentencePieceProcessor, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    found = library.encode(texts, num_threads=1)
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), np.concatenate([[0], np.cumsum(sizes)])


def encode(documents: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids, agrees): the ids of every whole text between the model's begin and end ids.

    `ids` holds little-endian unsigned 32-bit numbers; a null text counts as empty and has the two outer
    ids alone. Every batch is also encoded by the sentencepiece library, and `agrees` says whether it
    gives the text the same ids. `model` is a file that every executor finds under this path; it has no
    symbols of users' own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _loaded(model)
        library = vocabulary.library
        for batch in batches:
            for first, last in slices(batch.column(1), BATCH_BYTES):
                texts = [text or "" for text in batch.column(1).slice(first, last - first).to_pylist()]
                ids, at = vocabulary.ids(texts)
                other_ids, other_at = _library_ids(library, texts)
                if np.array_equal(at, other_at) and np.array_equal(ids, other_ids):
                    agrees = [True] * len(texts)
                else:
                    each = zip(at, at[1:], other_at, other_at[1:])
                    agrees = [np.array_equal(ids[a:b], other_ids[c:d]) for a, b, c, d in each]
                outer = np.insert(ids, np.repeat(at, [1, *[2] * (len(at) - 2), 1]), [library.bos_id(), library.eos_id()] * len(texts))
                edges = (at + 2 * np.arange(len(at))) * 4
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(edges.astype("<i4")), pa.py_buffer(outer.astype("<u4"))]),
                        pa.array(agrees),
                    ],
                    names=[key, "ids", "agrees"],
                )

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(run, f"`{key}` {kind}, ids binary, agrees boolean")


def decode(encoded: DataFrame, model: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """`encoded` with `text`, what the sentencepiece library makes of `ids`; null for null ids.

    A column `text` is replaced.
    """
    kept = [c for c in encoded.columns if c.lower() != text.lower()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _loaded(model).library
        for batch in batches:
            place = batch.schema.get_field_index(ids)
            for first, last in slices(batch.column(place), BATCH_BYTES):
                part = batch.slice(first, last - first)
                lists = [np.frombuffer(x, "<u4").tolist() if x is not None else None for x in part.column(place).to_pylist()]
                texts = [library.decode(x) if x else x and "" for x in lists]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*kept, text])

    rows = encoded.select(kept)
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(text, T.StringType())]))
