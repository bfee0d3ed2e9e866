"""Words and shingles of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of word bytes; every byte of a character outside ASCII counts alike, so the rules
hold for characters too. Words become 64-bit hashes: two different words share one with a chance
of about 2 ** -64, so equal hashes stand for equal words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
"""Texts are worked on in slices of about this many bytes, so memory stays bounded."""

_RANDOM = np.random.default_rng(20240229).integers(0, 1 << 63, 1024, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = int(_RANDOM[-1])
_POWERS: dict[int, np.ndarray] = {}


def word_bytes(separators: bytes) -> np.ndarray:
    """True for each byte that belongs to words: all but the separators."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


BLANK_SEPARATED = word_bytes(b" \t\n\v\f\r")
"""Words end at ASCII white space only."""
LETTERS_AND_DIGITS = word_bytes(bytes(b for b in range(128) if not chr(b).isalnum()))
"""Words are ASCII letters and digits and everything outside ASCII."""
LETTERS = word_bytes(bytes(b for b in range(128) if not chr(b).isalpha()))
"""Words are ASCII letters and everything outside ASCII."""

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly over all bits; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    """At least `count` powers of `base`, from the zeroth on, modulo 2 ** 64."""
    kept = _POWERS.get(base)
    if kept is None or len(kept) < count:
        kept = np.full(1 << max(16, (count - 1).bit_length()), base, dtype=np.uint64)
        kept[0] = 1
        _POWERS[base] = kept = np.cumprod(kept)
    return kept


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts take up to `limit` bytes; a longer text is alone in its range."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


class Texts:
    """Some texts with A-Z lower-cased, as one run of bytes whose parts hash in constant time.

    Null texts are empty.
    """

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1] or b"\0" * 8, dtype=np.int64)
        offsets = offsets[texts.offset : texts.offset + len(texts) + 1]
        values = texts.buffers()[2]
        raw = np.frombuffer(values, dtype=np.uint8) if values else np.empty(0, np.uint8)
        self.raw = raw[offsets[0] : offsets[-1]]
        """The bytes as they were, upper case included."""
        self.offsets = offsets - offsets[0]
        """Text i has the bytes offsets[i]:offsets[i + 1]."""
        self._sums = np.zeros(len(self.raw) + 1, dtype=np.uint64)
        np.cumsum(_RANDOM[_LOWER[self.raw]] * _powers(_BASE, len(self.raw) + 1)[: len(self.raw)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the parts starts[i]:ends[i]; equal parts have equal hashes wherever they stand."""
        inverse = _powers(pow(_BASE, -1, 1 << 64), len(self._sums))
        return mixed((self._sums[ends] - self._sums[starts]) * inverse[starts])

    def word_edges(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where words start and end; no word crosses from one text into the next."""
        inside = np.concatenate([[False], table[self.raw], [False]])
        starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        filled = np.flatnonzero(np.diff(self.offsets))
        firsts, lasts = self.offsets[filled], self.offsets[filled + 1] - 1
        starts[firsts], ends[lasts] = inside[firsts + 1], inside[lasts + 1]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1


class Words:
    """The lower-cased words of some texts, one after another."""

    def __init__(self, texts: pa.Array, table: np.ndarray):
        self.texts = Texts(texts)
        self.starts, self.ends = self.texts.word_edges(table)
        self.hashes = self.texts.hashes(self.starts, self.ends)
        self.first = np.searchsorted(self.starts, self.texts.offsets)
        """Text i has the words first[i]:first[i + 1]."""
        self.counts = np.diff(self.first)

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `length` words within a text, and where each text's runs begin.

        A text with fewer words has one run, all of it; a text without words has none.
        """
        runs = np.where(self.counts >= length, self.counts - length + 1, np.minimum(self.counts, 1))
        at = spread(self.first[:-1], runs)
        words = np.concatenate([self.hashes, np.zeros(length, np.uint64)])
        room = np.repeat(np.minimum(self.counts, length), runs)
        total = np.zeros(len(at), dtype=np.uint64)
        for k in range(length):
            total += np.where(k < room, words[at + k] * _RANDOM[256 + k], np.uint64(0))
        return mixed(total), np.concatenate([[0], np.cumsum(runs)])
