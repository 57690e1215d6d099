"""Tests for lattice encoding and decoding against the SentencePiece library."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from solvelake.llm import piece_model
from solvelake.llm.piece_model import PieceEncoder, PieceModel
from solvelake.llm.pieces import decode_pieces, encode_pieces
from solvelake.llm.queries import PIECE_MODEL
from solvelake.llm.word_cache import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def encoder(path):
    return PieceEncoder(PieceModel(path))


@settings(deadline=None, max_examples=150)
@given(
    texts=st.lists(st.text() | st.text(" ▁aeint=-.\r\n\x00"), min_size=1, max_size=8)
)
def test_encoding_arbitrary_text_matches_sentencepiece(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encoding_concatenated_pieces_matches_sentencepiece(encoder, library):
    pieces = [
        library.id_to_piece(piece_id) for piece_id in range(library.get_piece_size())
    ]
    rng = random.Random(0)
    texts = [
        *pieces,
        *("".join(rng.choices(pieces, k=3)) for _ in range(20_000)),
        *(piece * 5 for piece in pieces),
    ]
    texts += [f"a{char * count}b" for char in " =.a" for count in range(70)]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_corpus_encode_decode_round_trip(spark, path, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a▁b",
        "<s> </s> <0x41>",
        generate_prose("long", 20_000),
        "a" * 300_000,
        "end  ",
        "  start",
    ]
    rows = [*enumerate(texts), (99, "twice"), (99, "twice"), (None, "no id")]
    encoded_df = encode_pieces(
        add_conflicting_columns(documents(spark, rows), "piece_ids"), path
    )
    decoded_rows = decode_pieces(
        add_conflicting_columns(encoded_df, "text"), path
    ).collect()
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        text = dict(rows)[row.doc_id] or ""
        assert row.piece_ids == library.encode(text) and row.n_pieces == len(
            row.piece_ids
        )
        assert row.text == text.replace("▁", " ") and row.round_trip == (
            "▁" not in text
        )


def test_decoding_handles_null_special_and_invalid_ids(spark, path, library):
    word_ids = library.encode("word")
    unknown_text = library.decode([0])
    cases = [
        (None, ""),
        ([], ""),
        ([1, *word_ids, 2], "word"),
        ([*word_ids, 3 + 0xFF], "word�"),
    ]
    cases += [
        ([*word_ids, invalid_id], f"word{unknown_text}")
        for invalid_id in (None, -1, 10**6)
    ]
    cases_df = spark.createDataFrame(cases, "piece_ids array<int>, wanted string")
    assert all(
        row.text == row.wanted for row in decode_pieces(cases_df, path).collect()
    )


def test_encodes_words_longer_than_lattice_size(path, library, monkeypatch):
    monkeypatch.setattr(piece_model, "_LATTICE_SIZE", 97)
    texts = [
        "a" * 1001,
        " " * 1001,
        "=" * 500 + "x",
        generate_prose("glued", 20).replace(" ", ""),
    ]
    assert PieceEncoder(PieceModel(path)).encode(
        pa.array(texts)
    ).to_pylist() == library.encode(texts)
