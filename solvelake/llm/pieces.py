"""Shuffle-free SentencePiece encoding and decoding of whole corpora.

The model's lookup tables are serialised with the task closure, so executors do not need the model
file. Their size is bounded by the vocabulary, at about 12 MB for 32,000 pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from solvelake.llm import corpus
from solvelake.llm.arrays import lengths_to_offsets, chunk_slices, chunk_batches
from solvelake.llm.piece_model import PieceEncoder, PieceModel
from solvelake.llm.word_cache import CHUNK_BYTES

_IDS_PER_CHUNK = 1 << 21

_load_model = lru_cache(maxsize=4)(PieceModel)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenise each row into `doc_id`, `piece_ids`, `n_pieces` and `round_trip` (whether the ids decode to the text).

    The ids match the SentencePiece library's, without BOS or EOS tokens. Null or empty text produces no
    ids. Only text containing U+2581, SentencePiece's whitespace marker, fails the round trip. Long texts
    are not truncated. Null ids and duplicate rows are preserved, other columns are ignored, and empty
    input produces empty output.
    """
    corpus.limit_arrow_batch_size(docs.sparkSession)
    model = _load_model(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in chunk_batches(batches, CHUNK_BYTES):
            ids = encoder.encode(batch["text"])
            round_trip = pc.equal(
                model.decode(ids), batch["text"].cast(pa.large_binary())
            )
            columns = {
                "piece_ids": ids,
                "n_pieces": ids.value_lengths().cast(pa.int64()),
                "round_trip": round_trip,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    texts = docs.select(corpus.doc_id(), corpus.text().alias("text"))
    return texts.mapInArrow(
        encode, "doc_id long, piece_ids array<int>, n_pieces long, round_trip boolean"
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode `piece_ids` into a `text` column, replacing any existing column of that name.

    Null and empty lists decode to an empty string, and control ids are skipped. Null or out-of-vocabulary
    ids decode to the model's unknown token. Invalid UTF-8 sequences are replaced with U+FFFD.
    """
    corpus.limit_arrow_batch_size(df.sparkSession)
    model = _load_model(model_path)

    def decode(ids: pa.Array) -> pa.Array:
        chunks = chunk_slices(
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
            _IDS_PER_CHUNK,
        )
        return pa.concat_arrays(
            [model.decode(ids[chunk]).cast(pa.binary()) for chunk in chunks]
        )

    decoded = arrow_udf(decode, "binary")(col("piece_ids").cast("array<int>"))
    return df.withColumn("text", make_valid_utf8(decoded.cast("string")))
