"""Read and write token files encoded with directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each token ID is split into chunks of bits, least significant first. Level k stores the k-th chunk of
every ID that has one, a continuation bitmap, and a rank directory that counts the set bits before
each bitmap block. The rank of a set bit is the ID's index in the next level, so random access to a
token takes a few small reads per level and decodes no neighbouring tokens.

File layout, with all numbers little-endian:

- the 8 magic bytes `TOKNDAC1`, then the document count and level count as int64;
- per level, its bit width and chunk count as int64;
- the document IDs as int64, their null flags as one byte each, and their token offsets as int64;
- per level, the bit-packed chunks plus 8 padding bytes, then, except for the last level, the bitmap
  padded to 512-bit blocks, and a uint32 rank per block.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from solvelake.llm.arrays import lengths_to_offsets

_MAGIC = b"TOKNDAC1"
_BLOCK_BITS = 512
_BITS_PER_FLAG = 1 + 32 / _BLOCK_BITS


class _Level(NamedTuple):
    width: int
    count: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


def find_optimal_widths(token_ids: np.ndarray) -> list[int]:
    """Find the chunk widths that minimise the encoded size of `token_ids`, using dynamic programming."""
    max_bits = max(1, int(token_ids.max(initial=0)).bit_length())
    best = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        num_chunks = np.count_nonzero(token_ids >= 1 << low) if low else len(token_ids)
        best[low] = min(
            (
                num_chunks * (high - low + _BITS_PER_FLAG * (high < max_bits))
                + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, max_bits + 1)
        )
    return best[0][1]


def write(
    stream: pa.NativeFile, doc_ids: pa.Array, offsets: np.ndarray, token_ids: np.ndarray
) -> None:
    """Write a token file. `token_ids` are unsigned, up to 32 bits wide, and split into documents by `offsets`."""
    widths = find_optimal_widths(token_ids)
    level_headers = []
    sections = []
    for level, width in enumerate(widths, 1):
        level_headers += [width, len(token_ids)]
        sections.append(_pack_bits(token_ids & (1 << width) - 1, width))
        if level < len(widths):
            has_next = token_ids >= 1 << width
            bitmap = np.packbits(
                np.pad(has_next, (0, -len(token_ids) % _BLOCK_BITS)), bitorder="little"
            )
            popcounts = (
                np.bitwise_count(bitmap.view("<u8"))
                .reshape(-1, _BLOCK_BITS // 64)
                .sum(axis=1)
            )
            sections += [bitmap, lengths_to_offsets(popcounts)[:-1].astype("<u4")]
            token_ids = token_ids.compress(has_next) >> width
    doc_index = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        np.asarray(doc_ids.is_null()),
        offsets.astype("<i8"),
    ]
    stream.write(_MAGIC)
    for section in (
        np.array([len(doc_ids), len(widths), *level_headers], "<i8"),
        *doc_index,
        *sections,
    ):
        stream.write(section.tobytes())


class TokenFile:
    """Token file reader. Reads the header on open and tokens on demand."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        if file.read_at(len(_MAGIC), 0) != _MAGIC:
            raise ValueError("Not a token file.")
        self._documents, level_count = self._read("<i8", 2, len(_MAGIC)).tolist()
        self._documents_at = len(_MAGIC) + 16 * (1 + level_count)
        self._levels, offset = [], self._documents_at + 17 * self._documents + 8
        for width, count in (
            self._read("<i8", 2 * level_count, len(_MAGIC) + 16).reshape(-1, 2).tolist()
        ):
            bitmap_offset = offset + _packed_size(count, width)
            num_blocks = -(-count // _BLOCK_BITS)
            self._levels.append(
                _Level(
                    width,
                    count,
                    offset,
                    bitmap_offset,
                    bitmap_offset + num_blocks * _BLOCK_BITS // 8,
                )
            )
            offset = self._levels[-1].ranks_at + 4 * num_blocks

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, index: int) -> int:
        """Return the token at `index`, reading at most 80 bytes per level."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        token = shift = 0
        for level in self._levels:
            byte, bit = divmod(index * level.width, 8)
            token |= (
                self._number(8, level.chunks_at + byte) >> bit & (1 << level.width) - 1
            ) << shift
            if level is self._levels[-1]:
                break
            block, bit = divmod(index, _BLOCK_BITS)
            flags = self._number(
                _BLOCK_BITS // 8, level.bitmap_at + block * _BLOCK_BITS // 8
            )
            if not flags >> bit & 1:
                break
            index = (
                self._number(4, level.ranks_at + 4 * block)
                + (flags & (1 << bit) - 1).bit_count()
            )
            shift += level.width
        return token

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document IDs and their token offsets."""
        count = self._documents
        offset = self._documents_at
        doc_ids = pa.array(
            self._read("<i8", count, offset),
            mask=self._read("?", count, offset + 8 * count),
        )
        return doc_ids, self._read("<i8", count + 1, offset + 9 * count)

    def tokens(self) -> np.ndarray:
        """Decode all tokens, working from the last level to the first."""
        decoded = None
        for level in reversed(self._levels):
            packed = self._read(
                "u1", _packed_size(level.count, level.width), level.chunks_at
            )
            chunks = _unpack_bits(packed, level.count, level.width)
            if decoded is not None:
                bitmap = self._read(
                    "u1", level.ranks_at - level.bitmap_at, level.bitmap_at
                )
                chunks[
                    np.flatnonzero(np.unpackbits(bitmap, bitorder="little").view(bool))
                ] |= (decoded << level.width)
            decoded = chunks
        return decoded

    def _read(self, dtype: str, count: int, offset: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(count * np.dtype(dtype).itemsize, offset), dtype, count
        )

    def _number(self, size: int, offset: int) -> int:
        return int.from_bytes(self._file.read_at(size, offset), "little")


def _packed_size(count: int, width: int) -> int:
    return -(-count // 8) * width + 8


def _pack_bits(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack `chunks`. Each group of eight fills `width` bytes, so every lane has a fixed bit offset."""
    groups = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8)
    words = np.zeros((width // 8 + 1, len(groups)), "<u8")
    for lane in range(8):
        (word, bit), values = divmod(lane * width, 64), groups[:, lane].astype(
            np.uint64
        )
        words[word] |= values << bit
        if bit + width > 64:
            words[word + 1] |= values >> 64 - bit
    return np.pad(words.T.copy().view(np.uint8)[:, :width].ravel(), (0, 8))


def _unpack_bits(packed: np.ndarray, count: int, width: int) -> np.ndarray:
    groups = np.empty((-(-count // 8), 8), np.uint32)
    for lane in range(8):
        byte, bit = divmod(lane * width, 8)
        groups[:, lane] = (
            np.ndarray(len(groups), "<u8", packed, byte, (width,)) >> bit
            & (1 << width) - 1
        )
    return groups.ravel()[:count]
