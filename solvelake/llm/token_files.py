"""Write a corpus as token files in `doc_id` order, and read back documents or individual tokens.

Executors write the files directly to shared storage in the `dac` format. A Parquet manifest, written
last, lists each file with the offset of its first token. File names include the task attempt id, so
files left by failed attempts are never listed or overwritten.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    expr,
    floor,
    octet_length,
    sequence,
    xxhash64,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from solvelake.llm import corpus, dac
from solvelake.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    downcast_unsigned,
    lengths_to_offsets,
    chunk_slices,
    chunk_batches,
    run_start_mask,
)
from solvelake.llm.word_cache import CHUNK_BYTES, WordCache
from solvelake.operators.joins import lookup
from solvelake.runtime import ScratchSpace
from solvelake.sources.files import exists, qualify_path, get_task_filesystem

# UTF-8 lead bytes of control characters and all Unicode whitespace.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_BYTES_PER_CALL = 512
_PAGE_TOKENS = 1 << 20

_FILE_STATS_SCHEMA = (
    "task int, file string, start long, n_tokens long, n_documents long"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 22,
    task_bytes: int = 256 << 20,
) -> DataFrame:
    """Encode each text with a byte-level tokenizer, append `end_id`, and write the token ids to `folder`.

    Returns the manifest: `file`, `start`, `n_tokens` and `n_documents`. Documents are sorted by
    ascending `doc_id`, nulls last; rows with the same id are all kept, in a deterministic order. A null
    or empty text produces only `end_id`. A new file starts once the current one reaches `file_tokens`,
    and documents are never split across files. Each task processes up to about `task_bytes` of text.
    `folder` must not already exist. Other columns are ignored. Empty input produces an empty manifest
    and no token files.
    """
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    corpus.limit_arrow_batch_size(spark)
    tokenizer = _ByteLevelTokenizer(tokenizer_path)
    texts_df = docs.select(corpus.doc_id(), corpus.text().alias("text"))
    n_cores = spark.sparkContext.defaultParallelism
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_partitions = n_cores * math.ceil(total_bytes / task_bytes / n_cores)
    sort_keys = (asc_nulls_last("doc_id"), "tie")
    sorted_df = (
        texts_df.withColumn("tie", xxhash64("text"))
        .repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_files,
        folder=qualify_path(spark, folder),
        vocabulary=tokenizer,
        end_id=end_id,
        size=file_tokens,
    )
    with ScratchSpace(spark, "token-files") as scratch:
        file_stats_df = scratch.stage(
            sorted_df.mapInArrow(write_partition, _FILE_STATS_SCHEMA), "written"
        )
        # Collects only one row per task, regardless of corpus size.
        tokens_by_task = dict(
            file_stats_df.groupBy("task").agg(F.sum("n_tokens")).collect()
        )
        task_offsets = accumulate(
            (
                tokens_by_task.get(task, 0)
                for task in range(max(tokens_by_task, default=0))
            ),
            initial=0,
        )
        task_offset = expr(
            f"array({', '.join(f'{offset}L' for offset in task_offsets)})"
        )[col("task")]
        file_stats_df.withColumn("start", task_offset + col("start")).drop(
            "task"
        ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the file manifest of a completed write."""
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, `start` (token offset in the corpus), `n_tokens` and `ids`.

    `ids` is an array or, if `as_bytes` is set, a binary value of little-endian unsigned 32-bit integers.
    """
    manifest_df = read_manifest(spark, folder).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    read_partition = partial(
        _read_files, folder=qualify_path(spark, folder), as_bytes=as_bytes
    )
    ids_type = "binary" if as_bytes else "array<int>"
    return manifest_df.mapInArrow(
        read_partition, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def lookup_tokens(positions_df: DataFrame, folder: str) -> DataFrame:
    """Look up the `token` at each corpus-wide `position` by random access; null if out of range."""
    spark = positions_df.sparkSession
    end = col("start") + col("n_tokens") - 1
    pages = explode(
        sequence(floor(col("start") / _PAGE_TOKENS), floor(end / _PAGE_TOKENS))
    )
    file_pages_df = read_manifest(spark, folder).withColumn("page", pages)
    requests_df = positions_df.select(
        col("position").cast("long"),
        floor(col("position") / _PAGE_TOKENS).alias("page"),
    )
    joined_df = lookup(
        requests_df,
        file_pages_df,
        ["page"],
        where=col("position").between(col("start"), end),
    )
    read_partition = partial(_read_tokens, folder=qualify_path(spark, folder))
    return joined_df.sortWithinPartitions("position").mapInArrow(
        read_partition, "position long, token int"
    )


class _ByteLevelTokenizer:
    """A byte-level tokenizer wrapper that finds where a text can be split without changing its token ids."""

    def __init__(self, path: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        is_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        consumes_spaces = any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens.values()
        )
        if not is_byte_level or consumes_spaces or tokenizer.normalizer is not None:
            raise ValueError(
                f"{path} is not a byte-level tokenizer that keeps every byte of the text."
            )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._token_bytes = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int64)
        for token, token_id in tokenizer.get_vocab().items():
            self._token_bytes[token_id] = (
                len(token.encode()) if token_id in added_tokens else len(token)
            )
        self._begins_word = np.ones(256, bool)
        self._begins_word[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens.values()),
            ]
        ] = False

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes followed by a space and a word in the same text; the tokenizer always splits there."""
        split_mask = data[1:] == ord(" ")
        split_mask[:-1] &= self._begins_word.take(data[2:])
        split_mask[offsets[offsets > 1] - 2] = False
        return split_mask

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode many words per tokenizer call, then split the ids back into words by byte offset."""
        data, offsets = flatten_bytes(words)
        starts, buffer = offsets[:-1], data.tobytes()
        can_concat = np.append(False, self.cuts(data, offsets)[starts[1:] - 1])
        chunk_bounds = [
            *starts[~can_concat | run_start_mask(starts // _BYTES_PER_CALL)].tolist(),
            len(data),
        ]
        texts = (
            buffer[start:end].decode()
            for start, end in zip(chunk_bounds, chunk_bounds[1:])
        )
        encoded = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    vocabulary: _ByteLevelTokenizer,
    end_id: int,
    size: int,
) -> Iterator[pa.RecordBatch]:
    (file_system, path), task_context, start = (
        get_task_filesystem(folder),
        TaskContext.get(),
        0,
    )
    for file_index, (doc_ids, lengths, ids) in enumerate(
        _pack_documents(batches, vocabulary, end_id, size)
    ):
        file_name = f"tokens-{task_context.partitionId():06d}-{file_index:05d}-{task_context.taskAttemptId()}.dac"
        file_system.create_dir(path)
        with file_system.open_output_stream(f"{path}/{file_name}") as stream:
            dac.write(stream, doc_ids, lengths_to_offsets(lengths), ids)
        stats = {
            "start": [start],
            "n_tokens": [len(ids)],
            "n_documents": [len(doc_ids)],
        }
        yield pa.record_batch(
            {
                "task": pa.array([task_context.partitionId()], pa.int32()),
                "file": [file_name],
                **stats,
            }
        )
        start += len(ids)


def _pack_documents(
    batches: Iterator[pa.RecordBatch],
    vocabulary: _ByteLevelTokenizer,
    end_id: int,
    size: int,
) -> Iterator:
    """Tokenize the documents and yield the document ids, token counts and token ids of each output file."""
    # Disable tokenizer threading because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    cache = WordCache()
    doc_ids = []
    lengths = []
    ids = []
    for chunk in chunk_batches(batches, min(2 * size, CHUNK_BYTES)):
        data, offsets = flatten_bytes(chunk["text"])
        encoded = cache.encode(
            data, offsets, vocabulary.cuts(data, offsets), vocabulary.encode_words
        )
        doc_ids.append(chunk["doc_id"].take(np.arange(len(chunk))))
        lengths.append(encoded.value_lengths().to_numpy() + 1)
        ids.append(
            downcast_unsigned(
                np.insert(
                    encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
                )
            )
        )
        if sum(map(len, ids)) >= size:
            yield pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(
                ids
            )
            doc_ids, lengths, ids = [], [], []
    if ids:
        yield pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    file_system, path = get_task_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{path}/{entry['file']}") as file:
            token_file = dac.TokenFile(file)
            (doc_ids, offsets), tokens = token_file.documents(), token_file.tokens()
        if as_bytes:
            ids = binary_array(tokens.astype("<u4", copy=False), 4 * offsets).cast(
                pa.binary()
            )
        else:
            ids = list_array(tokens.view(np.int32), offsets)
        columns = {
            "doc_id": doc_ids,
            "start": entry["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": ids,
        }
        yield from (
            pa.record_batch(columns)[row_slice]
            for row_slice in chunk_slices(offsets, _PAGE_TOKENS)
        )


def _read_tokens(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, path = get_task_filesystem(folder)
    for batch in batches:
        tokens = []
        for file_name, rows in groupby(batch.to_pylist(), itemgetter("file")):
            if file_name is None:
                tokens += [None for _ in rows]
                continue
            with file_system.open_input_file(f"{path}/{file_name}") as file:
                token_file = dac.TokenFile(file)
                tokens += [token_file[row["position"] - row["start"]] for row in rows]
        yield pa.record_batch(
            {"position": batch["position"], "token": pa.array(tokens, pa.int32())}
        )
