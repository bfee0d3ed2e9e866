"""Token ids of whole texts, with every distinct word tokenized once per batch."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from collision_analytics.llm.text import slices, spread

BATCH_BYTES = 8 << 20
"""The more text a batch holds, the more often its words repeat."""

# How the vocabulary cuts a text: contractions, runs of letters, single digits, runs of other marks.
_PIECE = regex.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

# The model's alphabet has a printable letter for each byte: blanks and control bytes take 256, 257, ...
_UNPRINTABLE = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
_ALPHABET = {byte: 256 + k for k, byte in enumerate(_UNPRINTABLE)}


def _ragged(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    values = np.fromiter((x for row in lists for x in row), np.uint32, int(lengths.sum()))
    return values, np.cumsum(lengths) - lengths, lengths


class WordTokenizer:
    """Ids by a lower-casing tokenizer whose tokens never hold white space or cross a word's end.

    Such a tokenizer gives a text the ids of its words, one after another, so each distinct word
    needs to be tokenized only once.
    """

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.model = self.whole.model

    def _piece_ids(self, piece: str) -> list[int]:
        if piece == "\n":
            return []
        if not (piece.isascii() and piece.isprintable()):
            piece = piece.encode().decode("latin-1").translate(_ALPHABET)
        return [token.id for token in self.model.tokenize(piece)]

    def _word_ids(self, distinct_words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words in one array, and where each word's ids begin and how many there are."""
        # Words beyond Latin-1 may be composed anew or lower-cased by special rules; `<|` may begin a special token.
        hard = pc.match_substring_regex(distinct_words, r"[^\x{00}-\x{FF}]|<\|")
        plain = ~np.asarray(hard.to_numpy(zero_copy_only=False), dtype=bool)
        rest = distinct_words.filter(hard).to_pylist()
        rest_ids = [found.ids for found in self.whole.encode_batch_fast(rest, add_special_tokens=False)]
        easy_words = "\n".join(distinct_words.filter(pc.invert(hard)).to_pylist())
        cut = pa.array(_PIECE.findall(easy_words.lower()), pa.string())
        coded = pc.dictionary_encode(cut)
        distinct, at = coded.dictionary.to_pylist(), np.asarray(coded.indices, dtype=np.int64)
        values, starts, lengths = _ragged([self._piece_ids(piece) for piece in distinct])
        easy_values = values[spread(starts[at], lengths[at])]
        word_of = np.cumsum(np.asarray(pc.equal(cut, "\n"), dtype=np.int64)) if len(cut) else np.empty(0, np.int64)
        easy_lengths = np.bincount(word_of, lengths[at], minlength=int(plain.sum())).astype(np.int64)
        rest_values, _, rest_lengths = _ragged(rest_ids)
        counts, begins = np.empty(len(plain), np.int64), np.empty(len(plain), np.int64)
        counts[plain], counts[~plain] = easy_lengths[: int(plain.sum())], rest_lengths
        begins[plain] = np.cumsum(counts[plain]) - counts[plain]
        begins[~plain] = len(easy_values) + np.cumsum(rest_lengths) - rest_lengths
        return np.concatenate([easy_values, rest_values]), begins, counts

    def ids(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by the id `end`, and where each text's ids begin."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
        coded = pc.dictionary_encode(split.flatten())
        values, starts, lengths = self._word_ids(coded.dictionary)
        at = np.asarray(coded.indices, dtype=np.int64)
        words = np.asarray(pc.list_value_length(split), dtype=np.int64)
        # The end of a text is one more word of it.
        ends = np.cumsum(words)
        at = np.insert(at, ends, len(starts))
        starts, lengths = np.append(starts, len(values)), np.append(lengths, 1)
        ids = np.append(values, np.uint32(end))[spread(starts[at], lengths[at])]
        after = np.cumsum(lengths[at])[ends + np.arange(len(ends))] if len(ends) else ends
        return ids, np.concatenate([[0], after])


@lru_cache(maxsize=2)
def _loaded(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(
    documents: DataFrame, tokenizer: str, longest: int, end: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The token ids of every text and a closing `end`, cut into pieces of up to `longest` ids.

    One row a piece: key, start (the ids before it), length, doc_tokens (all ids of its document)
    and ids (little-endian unsigned 32-bit numbers). A null or empty text has the one id `end`.
    `tokenizer` is a file that every executor finds under this path.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            for first, last in slices(texts, BATCH_BYTES):
                ids, at = _loaded(tokenizer).ids(texts.slice(first, last - first), end)
                sizes = np.diff(at)
                pieces = -(-sizes // longest)
                owner = np.repeat(np.arange(len(sizes)), pieces)
                start = spread(np.zeros(len(sizes), np.int64), pieces) * longest
                length = np.minimum(sizes[owner] - start, longest)
                data = pa.py_buffer(ids.astype("<u4"))
                for some in range(0, len(owner), 2000):  # keeps a batch of ids small
                    part = slice(some, some + 2000)
                    begins = (at[owner[part]] + start[part]) * 4
                    edges = pa.py_buffer(np.append(begins, begins[-1] + length[part][-1] * 4).astype("<i4"))
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).slice(first, last - first).take(pa.array(owner[part])),
                            pa.array(start[part]),
                            pa.array(length[part]),
                            pa.array(sizes[owner[part]]),
                            pa.Array.from_buffers(pa.binary(), len(begins), [None, edges, data]),
                        ],
                        names=[key, "start", "length", "doc_tokens", "ids"],
                    )

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, start long, length long, doc_tokens long, ids binary"
    )
