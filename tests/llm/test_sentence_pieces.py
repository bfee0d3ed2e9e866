"""Ids must equal those of the sentencepiece library, character for character. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from collision_analytics.llm import sentence_pieces
from collision_analytics.llm.queries import sentence_piece_file

LETTERS = "aabe  èñ\n\t漢字0<▁ 😀thing.\x00́\xa0"
ODD = [None, "", " ", " a ", "\n\n", "a" * 3000, "ab" * 2000 + " x", "▁▁x", "<s></s><unk><0x41>", " " * 900, "漢字" * 600]


def texts() -> list[str | None]:
    chosen = random.Random(4)
    return ODD + ["".join(chosen.choices(LETTERS, k=chosen.randint(0, 60))) for _ in range(2000)]


def test_ids_and_decoded_texts_equal_the_librarys(spark):
    library = SentencePieceProcessor(model_file=sentence_piece_file())
    rows = spark.createDataFrame([(k, t, True) for k, t in enumerate(texts())], "doc_id long, text string, agrees boolean")
    found = sentence_pieces.decode(sentence_pieces.encode(rows, sentence_piece_file()), sentence_piece_file())
    assert found.columns == ["doc_id", "ids", "agrees", "text"]
    found = {r.doc_id: r for r in found.collect()}
    assert len(found) == len(texts())
    for k, text in enumerate(texts()):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[k].ids, "<u4").tolist() == ids
        assert found[k].text == library.decode(ids) and found[k].agrees


def test_long_parts_merge_as_short_ones_do(monkeypatch):
    vocabulary = sentence_pieces.MergeVocabulary(sentence_piece_file())
    some = [t for t in texts() if t][:300]
    together = vocabulary.ids(some)
    monkeypatch.setattr(sentence_pieces, "WIDEST", 4)
    for a, b in zip(together, vocabulary.ids(some)):
        assert np.array_equal(a, b)


def test_an_empty_table_has_no_ids(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert sentence_pieces.encode(rows, sentence_piece_file()).count() == 0


def test_a_model_without_byte_pieces_is_refused(monkeypatch):
    monkeypatch.setattr(SentencePieceProcessor, "is_byte", lambda self, i: False)
    with pytest.raises(ValueError, match="single bytes"):
        sentence_pieces.MergeVocabulary(sentence_piece_file())
