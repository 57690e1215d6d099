"""Array-backed SentencePiece vocabulary and a lattice-based encoder.

The words in a batch are concatenated and indexed with a suffix array. A binary search for each
piece finds the range of its occurrences, which form the edges of a lattice. The edges are sorted by
position and relaxed from left to right.

Byte-pair encoding (BPE) is defined by merge order rather than by the best total score. An edge is
therefore selected if it is *compatible* with the preceding selected edge: encoding their concatenated
text returns the same two pieces. A sequence is the BPE encoding if and only if all adjacent pairs are
compatible (Berglund and van der Merwe, 2023), so exactly one edge is selected at each position and
the ids match those of the SentencePiece library.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from sentencepiece import SentencePieceProcessor

from solvelake.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    flatten_bytes,
    list_array,
    downcast_unsigned,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    build_suffix_array,
    chunk_texts,
)
from solvelake.llm.word_cache import WordCache

_SPACE_MARK, _SPACE = "\u2581", ord(" ")
_NEVER = np.iinfo(np.int32).max
_LATTICE_SIZE = 1 << 18
_LONGEST_PIECE = 62
_MEMO_BITS = 21
_PROBE = "  Unbelievably, the \uff21 \ufb01rst  caf\u00e9\tcosts 12.50\u20ac\n\U0001f9ee thinstationers "


class PieceModel:
    """Lookup tables for a SentencePiece BPE model with byte fallback and no normalisation.

    Raises ValueError for any other kind of model.
    """

    def __init__(self, path: str) -> None:
        processor = SentencePieceProcessor(model_file=path)
        self.size = processor.get_piece_size()
        self.unknown = processor.unk_id()
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(self.size)
            if not any(check(piece_id) for check in special_checks)
        ]
        vocab = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }

        self.longest = max(map(len, vocab))
        pieces = sorted(vocab)
        self.ids = np.array([vocab[piece] for piece in pieces], np.int32)
        self.lower_bounds = np.array(pieces, f"<U{self.longest}")
        self.upper_bounds = np.array(
            [piece.ljust(self.longest, "\U0010ffff") for piece in pieces]
        )
        self.lengths = np.ones(self.size, np.int32)
        self.lengths[self.ids] = [len(piece) for piece in pieces]

        surfaces = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        surfaces |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        surfaces[self.unknown] = processor.decode([self.unknown]).encode()
        self.surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(self.size)],
            pa.large_binary(),
        )

        scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(self.size)]
        )
        self._trace_merges(vocab, np.unique(-scores, return_inverse=True)[1].tolist())
        crosses_words = any(" " in piece.lstrip(" ") for piece in pieces)
        has_all_chars = set("".join(pieces)) <= vocab.keys()
        matches_reference = PieceEncoder(self).encode(
            pa.array([_PROBE])
        ).to_pylist() == [processor.encode(_PROBE)]
        if (
            crosses_words
            or self.longest > _LONGEST_PIECE
            or not has_all_chars
            or not matches_reference
        ):
            raise ValueError(
                f"{path} is not a byte-pair model with byte fallback that leaves text unnormalised."
            )

    def fits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair is compatible, i.e. encoding its concatenated text returns the same two pieces.

        The merges of both pieces are replayed in rank order, leftmost first. A pair is incompatible if
        a merge across the boundary ever precedes the next merge on both sides.
        """
        is_compatible = np.ones(len(left), bool)
        active_idx = np.arange(len(left))
        left_step = left.astype(np.int64) * self.longest
        right_step = right.astype(np.int64) * self.longest
        while len(active_idx):
            key = (
                self._last_parts[left_step].astype(np.int64) * self.size
                + self._first_parts[right_step]
            )
            merge_idx = np.searchsorted(self._merge_keys, key)
            boundary_rank = np.where(
                self._merge_keys[merge_idx] == key, self._merge_ranks[merge_idx], _NEVER
            )
            left_rank = self._next_ranks[left_step]
            right_rank = self._next_ranks[right_step]
            has_conflict = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_compatible[active_idx[has_conflict]] = False
            is_active = ~has_conflict & (np.minimum(left_rank, right_rank) < _NEVER)
            advance_left = left_rank <= right_rank
            left_step = (left_step + advance_left)[is_active]
            right_step = (right_step + ~advance_left)[is_active]
            active_idx = active_idx[is_active]
        return is_compatible

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added during encoding."""
        values = ids.flatten().fill_null(self.unknown).to_numpy()
        values = np.where((values < 0) | (values >= self.size), self.unknown, values)
        data, offsets = flatten_bytes(self.surfaces.take(values))
        decoded = binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, ""),
            decoded,
        )

    def _trace_merges(self, vocab: dict[str, int], ranks: list[int]) -> None:
        """Build the merge table and record the sequence of merges applied to each piece's own text."""
        merges = {self.size**2: _NEVER}
        steps = np.zeros((self.size, self.longest, 3), np.int32)
        steps[:] = self.unknown, self.unknown, _NEVER
        rank_by_piece = {piece: ranks[piece_id] for piece, piece_id in vocab.items()}
        for piece, piece_id in vocab.items():
            for split in range(1, len(piece)):
                if piece[:split] in vocab and piece[split:] in vocab:
                    merges[vocab[piece[:split]] * self.size + vocab[piece[split:]]] = (
                        ranks[piece_id]
                    )
            parts, trace = list(piece), []
            while not trace or trace[-1][2] < _NEVER:
                pair_ranks = [
                    rank_by_piece.get(left + right, _NEVER)
                    for left, right in zip(parts, parts[1:])
                ] or [_NEVER]
                pos = pair_ranks.index(min(pair_ranks))
                trace.append(
                    (
                        vocab.get(parts[0], self.unknown),
                        vocab.get(parts[-1], self.unknown),
                        pair_ranks[pos],
                    )
                )
                parts[pos : pos + 2] = ["".join(parts[pos : pos + 2])]
            steps[piece_id, : len(trace)] = trace
        self._merge_keys, self._merge_ranks = np.array(sorted(merges.items())).T.copy()
        self._first_parts, self._last_parts, self._next_ranks = steps.reshape(
            -1, 3
        ).T.copy()


class PieceEncoder:
    """Per-task encoder that caches encoded words and pair compatibility across batches."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._lengths = model.lengths.tolist()
        self._words = WordCache()
        self._memo = np.full(1 << _MEMO_BITS, -1, np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
        )
        data, offsets = flatten_bytes(
            pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
        )
        return self._words.encode(
            data,
            offsets,
            (data[:-1] != _SPACE) & (data[1:] == _SPACE),
            self._encode_words,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            [self._encode_portion(chunk) for chunk in chunk_texts(words, _LATTICE_SIZE)]
        )

    def _encode_portion(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        codepoints = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_lead_byte = data & 0xC0 != 0x80
        byte_to_char = np.cumsum(is_lead_byte) - 1
        char_to_word = np.repeat(
            np.arange(len(words), dtype=np.int32), np.diff(offsets)
        )[is_lead_byte]
        selected_ids = np.full(len(codepoints), self._model.unknown, np.int32)
        for start in range(0, len(codepoints), _LATTICE_SIZE):
            window = slice(
                max(0, start - 2 * self._model.longest), start + _LATTICE_SIZE
            )
            self._relax(
                selected_ids[window],
                start - window.start,
                codepoints[window],
                char_to_word[window],
            )
        # Out-of-vocabulary characters fall back to byte pieces.
        is_unknown = (selected_ids == self._model.unknown)[byte_to_char]
        ids = np.where(
            is_unknown, self._model.byte_ids[data], selected_ids[byte_to_char]
        )
        output_mask = is_unknown | (
            is_lead_byte & self._path(selected_ids)[byte_to_char]
        )
        return list_array(ids[output_mask], lengths_to_offsets(output_mask)[offsets])

    def _edges(
        self, codepoints: np.ndarray, char_to_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first position, last position and id of every occurrence of a piece within a word."""
        model = self._model
        suffix_array = build_suffix_array(codepoints, model.longest).astype(np.int32)
        suffixes = sliding_window_view(
            np.pad(codepoints, (0, model.longest)), model.longest
        )[suffix_array]
        suffixes = suffixes.view(model.lower_bounds.dtype).ravel()
        low = np.searchsorted(suffixes, model.lower_bounds)
        counts = np.searchsorted(suffixes, model.upper_bounds, "right") - low
        first = suffix_array[ranges(low, counts)]
        piece_ids = np.repeat(model.ids, counts)
        last = first + model.lengths[piece_ids] - 1
        within_word = char_to_word[first] == char_to_word[last]
        return first[within_word], last[within_word], piece_ids[within_word]

    def _relax(
        self,
        selected_ids: np.ndarray,
        settled: int,
        codepoints: np.ndarray,
        char_to_word: np.ndarray,
    ) -> None:
        """Fill `selected_ids` with the piece ending at each position. The first `settled` positions are context only."""
        first, last, piece_ids = self._edges(codepoints, char_to_word)
        order = np.argsort(downcast_unsigned(last), kind="stable")
        first = first[order]
        last = last[order]
        piece_ids = piece_ids[order]
        # Exactly one edge is selected per position, so default to the single character unless a longer piece is compatible.
        is_single_char = first == last
        is_pending = last >= settled
        selected_ids[last[is_single_char & is_pending]] = piece_ids[
            is_single_char & is_pending
        ]
        edges = np.flatnonzero(~is_single_char & is_pending)

        # For each edge, build a bitmask of the lengths of its incompatible predecessors.
        end_offsets = lengths_to_offsets(np.bincount(last, minlength=len(codepoints)))
        prev_positions = first[edges] - 1
        counts = (
            np.diff(end_offsets)[prev_positions]
            * ~run_start_mask(char_to_word)[prev_positions + 1]
        )
        prev_ids = piece_ids[ranges(end_offsets[prev_positions], counts)]
        conflict_bits = ~self._fits(
            prev_ids, np.repeat(piece_ids[edges], counts)
        ) << self._model.lengths[prev_ids].astype(np.int64)
        conflict_masks = np.diff(
            lengths_to_offsets(conflict_bits)[lengths_to_offsets(counts)]
        )

        selected = selected_ids.tolist()
        lengths = self._lengths
        for prev_pos, pos, candidate, mask in zip(
            *map(
                memoryview,
                (prev_positions, last[edges], piece_ids[edges], conflict_masks),
            )
        ):
            if not mask >> lengths[selected[prev_pos]] & 1:
                selected[pos] = candidate
        selected_ids[:] = selected

    def _path(self, selected_ids: np.ndarray) -> np.ndarray:
        """Backtrack from the last character and return a mask of the selected pieces on the path."""
        on_path = bytearray(len(selected_ids))
        lengths = self._model.lengths[selected_ids].astype(np.uint8).tobytes()
        pos = len(selected_ids) - 1
        while pos >= 0:
            on_path[pos] = True
            pos -= lengths[pos]
        return np.frombuffer(on_path, bool)

    def _fits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Call `PieceModel.fits` through a direct-mapped cache whose entries pack a pair key and its result bit."""
        pair_keys = left.astype(np.int64) * self._model.size + right
        slots = (pair_keys.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - _MEMO_BITS).view(
            np.int64
        )
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            unique_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            entries[misses] = (
                unique_keys << 1
                | self._model.fits(*np.divmod(unique_keys, self._model.size))
            )[inverse]
            self._memo[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)
