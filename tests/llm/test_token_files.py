"""Tests for directly addressable code (DAC) round trips, and for token files against the tokenizers library."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from solvelake.llm import dac
from solvelake.llm.arrays import flatten_bytes
from solvelake.llm.queries import BYTE_TOKENIZER
from solvelake.llm.token_files import (
    _ByteLevelTokenizer,
    read_token_files,
    lookup_tokens,
    write_token_files,
)
from solvelake.llm.word_cache import WordCache, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_conflicting_columns,
)

FRAGMENTS = [*" \n\t \u0085 　\x1c'sa1.<é€", "  ", " the", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def vocabulary(path):
    return _ByteLevelTokenizer(path)


def serialize_token_ids(ids) -> pa.Buffer:
    stream = pa.BufferOutputStream()
    dac.write(
        stream,
        pa.array([None], pa.int64()),
        np.array([0, len(ids)]),
        np.array(ids, np.uint32),
    )
    return stream.getvalue()


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**32 - 1), max_size=40),
    st.integers(1, 40),
)
def test_dac_round_trips_ids_with_bulk_and_indexed_reads(pattern, repeats):
    ids = pattern * repeats
    token_file = dac.TokenFile(pa.BufferReader(serialize_token_ids(ids)))
    assert token_file.tokens().tolist() == ids
    assert list(token_file) == ids


def test_file_is_compact_and_random_access_reads_few_bytes():
    class CountingReader:
        def __init__(self, buffer):
            self.reader = pa.BufferReader(buffer)
            self.bytes_read = 0

        def read_at(self, size, offset):
            self.bytes_read += size
            return self.reader.read_at(size, offset)

    ids = np.minimum(np.random.default_rng(0).zipf(1.3, 500_000), 50_000)
    reader = CountingReader(buffer := serialize_token_ids(ids))
    assert dac.TokenFile(reader)[int(np.flatnonzero(ids == 50_000)[-1])] == 50_000
    assert reader.bytes_read < 1000
    assert buffer.size < 1.2 * len(ids)


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_cached_word_encoding_matches_reference_tokenizer(vocabulary, encode, texts):
    cache = WordCache(max_bytes=20)
    for batch in (texts[:1], texts, texts[::-1]):
        data, offsets = flatten_bytes(pa.array(batch))
        ids = cache.encode(
            data, offsets, vocabulary.cuts(data, offsets), vocabulary.encode_words
        )
        assert ids.to_pylist() == [encode(text) for text in batch]


def test_token_files_store_corpus_in_doc_id_order(spark, path, encode, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose("long", 20_000),
        *(generate_prose(seed, 6) for seed in range(120)),
    ]
    rows = [*enumerate(texts, -5), (500, "twice"), (500, "twice"), (None, "no id")]
    output_dir = str(tmp_path / "my tokens")
    docs_df = add_conflicting_columns(documents(spark, rows[::-1]), "tie", "start")
    manifest_df = write_token_files(
        docs_df, output_dir, path, end_id=2, file_tokens=1000
    )
    expected_ids = [[*encode(text), 2] for _, text in rows]
    token_stream = [token for ids in expected_ids for token in ids]

    actual_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [(row.doc_id, row.ids, row.n_tokens) for row in actual_rows] == [
        (doc[0], ids, len(ids)) for doc, ids in zip(rows, expected_ids)
    ]
    assert [row.start for row in actual_rows] == np.cumsum(
        [0, *map(len, expected_ids)]
    )[:-1].tolist()
    manifest_rows = manifest_df.orderBy("file").collect()
    assert len(manifest_rows) > 10 and manifest_rows == sorted(
        manifest_rows, key=lambda entry: entry.start
    )

    positions = [*range(0, len(token_stream), 997), len(token_stream) - 1]
    positions_df = spark.createDataFrame(
        [(position,) for position in (*positions, -1, len(token_stream), None)],
        "position long",
    )
    token_by_position = dict(lookup_tokens(positions_df, output_dir).collect())
    assert token_by_position == {
        position: token_stream[position] for position in positions
    } | {-1: None, len(token_stream): None, None: None}
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, path, end_id=2)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        _ByteLevelTokenizer(get_tokenizer_path("word_bpe_49k.json"))
