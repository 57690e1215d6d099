"""MinHash LSH bands and odd sketches over word shingles.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Shared samples
cancel in the XOR of two sketches, so its population count measures only the symmetric difference
of the two sets, and the estimate becomes more precise as their similarity increases.
"""

from __future__ import annotations

import math

import numpy as np
from xxhash import xxh3_64_intdigest

from solvelake.llm.arrays import GOLDEN_RATIO_64, mix64, run_start_mask

_SHINGLES_PER_CHUNK = 512
_MARGIN_STDDEVS = 5


class SimilarityConfig:
    """Near-duplicate criteria, and the signatures and sketches used to find matching texts.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its
    distinct n-grams of `shingle_words` words, or a single shingle if it has fewer words. Two texts are
    near duplicates if their Jaccard similarity is at least `percent` percent. The number of bands, each
    of `band_rows` MinHash values, is chosen so that a pair at the threshold is missed with probability
    below `miss_chance`. A sketch maps the `sketch_bits` smallest shingle hashes to a bitmap of that size.
    """

    def __init__(
        self,
        percent: int = 80,
        shingle_words: int = 5,
        band_rows: int = 6,
        miss_chance: float = 1e-6,
        sketch_bits: int = 2048,
    ) -> None:
        if not 0 < percent <= 100 or shingle_words < 1 or sketch_bits % 64:
            raise ValueError(
                "Need a percent of 1 to 100, a word or more per shingle, and sketches of whole longs."
            )
        self.percent = percent
        self.shingle_words = shingle_words
        self.sketch_bits = sketch_bits
        band_miss_prob = 1 - (percent / 100) ** band_rows
        self.bands = (
            math.ceil(math.log(miss_chance, band_miss_prob)) if band_miss_prob else 1
        )
        self._seeds = mix64(
            np.arange(1, self.bands * band_rows + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        self._multipliers = (self._seeds.astype(np.uint32) | 1)[:, None]

    def signature(self, text: bytes) -> tuple[int, np.ndarray]:
        """Return the number of distinct shingles and one LSH bucket per band, or no buckets if there are no shingles."""
        hashes = self.hashes(text).astype(np.uint32)
        if not len(hashes):
            return 0, np.empty(0, np.int64)
        chunk_starts = range(0, len(hashes), _SHINGLES_PER_CHUNK)
        minhashes = np.min(
            [
                (self._multipliers * hashes[i : i + _SHINGLES_PER_CHUNK]).min(axis=1)
                for i in chunk_starts
            ],
            axis=0,
        )
        return len(hashes), mix64(self._seeds + minhashes).reshape(self.bands, -1).sum(
            axis=1
        ).view(np.int64)

    def sketch(self, text: bytes) -> bytes:
        """Return the parity bitmap of the text's bottom-k MinHash sample."""
        bit_positions = (
            mix64(self.hashes(text)[: self.sketch_bits]) % self.sketch_bits
        ).astype(np.int64)
        return np.packbits(
            np.bincount(bit_positions, minlength=self.sketch_bits) & 1
        ).tobytes()

    def estimate(
        self,
        hamming_distance: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's estimated Jaccard similarity and whether it could still meet the threshold.

        `hamming_distance` is the distance between a pair's sketches, and `left_sizes` and `right_sizes` are
        the sizes of its shingle sets. A pair is rejected only if those sizes rule out a match, or its samples
        differ by five standard deviations more than expected for a pair at the threshold.
        """
        n_bits = self.sketch_bits
        threshold = self.percent / 100
        smaller = np.minimum(left_sizes, right_sizes)
        larger = np.maximum(left_sizes, right_sizes)
        n_sampled = np.minimum(smaller, n_bits) + np.minimum(larger, n_bits)
        sample_rate = np.minimum(1, n_bits / larger)
        estimated_diff = (
            -n_bits
            / 2
            * np.log(np.maximum(1 - 2 * hamming_distance / n_bits, 1 / n_bits))
        )
        overlap = np.clip((n_sampled - estimated_diff) / 2 / sample_rate, 0, smaller)

        min_overlap = np.minimum(
            threshold / (1 + threshold) * (smaller + larger), smaller
        )
        expected_diff = n_sampled - 2 * min_overlap * sample_rate
        sampling_variance = (
            4
            * min_overlap
            * sample_rate
            * (1 - min_overlap / larger)
            * (1 - sample_rate)
        )
        collision_variance = (
            n_bits / 4 * np.expm1(4 * expected_diff / n_bits) - expected_diff
        )
        max_diff = (
            expected_diff
            + 1
            + _MARGIN_STDDEVS
            * np.sqrt(np.maximum(sampling_variance + collision_variance, 0))
        )
        return overlap / (smaller + larger - overlap), (estimated_diff <= max_diff) & (
            100 * smaller >= self.percent * larger
        )

    def confirms(self, text: bytes, other_text: bytes) -> bool:
        """Return whether two texts are near duplicates, using the exact Jaccard similarity of their unhashed shingles."""
        shingles = self._shingles(text)
        other_shingles = self._shingles(other_text)
        overlap = len(shingles & other_shingles)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(shingles) + len(other_shingles) - overlap
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of the text's distinct shingles."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = (
                hashes * GOLDEN_RATIO_64 + word_hashes[offset : offset + len(hashes)]
            )
        hashes = np.sort(mix64(hashes))
        return hashes[run_start_mask(hashes)]

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )
