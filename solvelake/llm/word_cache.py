"""Tokenise each distinct word once per task, for tokenizers whose tokens never cross word boundaries."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from solvelake.llm.arrays import binary_array, flatten_bytes, list_array

CHUNK_BYTES = 3 << 19
_CACHE_BYTES = 16 << 20
_CACHE_SLOTS = 1 << 22


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Name the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return os.path.join(folder, filename)


class WordCache:
    """Bounded cache of token ids per word. Keeps the first words seen, which include all the frequent ones."""

    def __init__(self, max_bytes: int = _CACHE_BYTES) -> None:
        # A word never has more token ids than bytes. Memory is only committed as the arrays fill.
        self._bytes = np.empty(max_bytes, np.uint8)
        self._ids = np.empty(max_bytes, np.int32)
        self._byte_offsets = np.zeros(max_bytes + 2, np.int64)
        self._id_offsets = np.zeros(max_bytes + 2, np.int32)
        self._places = np.zeros(_CACHE_SLOTS, np.int32)
        self._count = 1

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        is_word_end: np.ndarray,
        encode_words: Callable[[pa.Array], pa.ListArray],
    ) -> pa.ListArray:
        """Return the token ids of the texts delimited by `offsets` in `data`.

        `is_word_end` marks the bytes after which a word ends, and `encode_words` tokenises cache misses.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_word_end
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids_per_word = self._ids_of(words.dictionary, encode_words).take(words.indices)
        return list_array(
            ids_per_word.values,
            ids_per_word.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _ids_of(
        self, words: pa.Array, encode_words: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of distinct words. A hash slot points to its first word, or to the empty word if unused."""
        slots = (
            np.fromiter(
                map(xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64
            )
            % _CACHE_SLOTS
        )
        entry_indices = self._places[slots]
        used_range = slice(self._count + 1)
        cached_words = binary_array(self._bytes, self._byte_offsets[used_range]).take(
            entry_indices
        )
        cached_ids = list_array(self._ids, self._id_offsets[used_range]).take(
            entry_indices
        )
        is_miss = np.asarray(pc.not_equal(cached_words, words))
        if not is_miss.any():
            return cached_ids
        new_words = words.filter(is_miss)
        new_ids = encode_words(new_words)
        self._remember(new_words, new_ids, slots[is_miss])
        take_indices = np.where(
            is_miss, len(words) - 1 + np.cumsum(is_miss), np.arange(len(words))
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(take_indices)

    def _remember(self, words: pa.Array, ids: pa.ListArray, slots: np.ndarray) -> None:
        (data, offsets), new_range = flatten_bytes(words), slice(
            self._count, self._count + len(words) + 1
        )
        used_bytes = self._byte_offsets[self._count]
        used_ids = self._id_offsets[self._count]
        if used_bytes + len(data) > len(self._bytes):
            return
        (
            self._bytes[used_bytes:][: len(data)],
            self._ids[used_ids:][: len(ids.values)],
        ) = (data, ids.values)
        self._byte_offsets[new_range], self._id_offsets[new_range] = (
            used_bytes + offsets,
            used_ids + ids.offsets.to_numpy(),
        )
        insertable_indices = np.flatnonzero(self._places[slots] == 0)
        self._places[slots[insertable_indices]] = self._count + insertable_indices
        self._count += len(words)
