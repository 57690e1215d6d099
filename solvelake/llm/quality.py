"""Document quality scoring with a linear-chain conditional random field (CRF) over lines (Lafferty et al., 2001).

Each line is labelled good or bad. A line's unary potential depends on its own features and those
of the previous and next lines. The pairwise potential encourages adjacent lines to share a label,
and weakens as their features diverge. The forward-backward algorithm computes each line's marginal
probability of being good, and the document score is the mean of these, weighted by line length.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from solvelake.llm import corpus
from solvelake.llm.arrays import (
    list_array,
    lengths_to_offsets,
    run_start_mask,
    chunk_texts,
)
from solvelake.llm.training import optimize_with_adam, sample_labelled_docs
from solvelake.runtime import ScratchSpace

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_SYMBOLS = "".join(
    char for char in string.punctuation if char not in _PROSE_PUNCTUATION
)
_BYTE_CLASSES = tuple(
    chars.encode()
    for chars in (string.ascii_uppercase, string.digits, _PROSE_PUNCTUATION, _SYMBOLS)
)
_NUM_LINE_FEATURES = 2 * len(_BYTE_CLASSES) + 9
_CHUNK_BYTES = 1 << 20
_LINES_PER_CHUNK = 1 << 15
_MAX_LOG_ODDS = 30
_DOCS_PER_CHAIN = 3


@dataclass(frozen=True)
class LineFeatures:
    """The text index, length and feature vector of each non-blank line in a batch of texts."""

    text: np.ndarray
    length: np.ndarray
    features: np.ndarray

    @staticmethod
    def of(texts: list[bytes]) -> LineFeatures:
        """Extract vocabulary-independent features: character classes, lengths and repetition."""
        stats = np.fromiter(
            _iter_line_counts(texts), (np.float32, 8 + len(_BYTE_CLASSES))
        ).T
        (
            text_idx,
            length,
            n_words,
            ends_sentence,
            starts_lower,
            n_repeats,
            n_adjacent,
            is_duplicate,
        ) = stats[:8]
        ratios = stats[8:] / length
        sizes = (np.log(length) / 8, np.minimum(length / n_words, 24) / 12)
        repetition = (
            n_repeats / n_words,
            n_adjacent / n_words,
            np.sqrt(n_adjacent / n_words),
            is_duplicate,
        )
        features = np.stack(
            [
                *ratios,
                *np.sqrt(ratios),
                *sizes,
                *repetition,
                ends_sentence,
                starts_lower,
                n_words == 1,
            ],
            axis=1,
        )
        return LineFeatures(text_idx.astype(np.int64), length, features)


@dataclass(frozen=True)
class QualityModel:
    """CRF weights for the unary (`line_weights`) and pairwise (`bond_weights`) potentials."""

    line_weights: np.ndarray
    bond_weights: np.ndarray

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the `score` and `line_scores` of each text."""
        lines = LineFeatures.of(texts.to_pylist())
        p_good, _ = compute_marginals(*self._potentials(lines))
        total, weighted = (
            np.bincount(lines.text, lines.length * factor, len(texts))
            for factor in (1, p_good)
        )
        line_scores = list_array(
            p_good.astype(np.float32),
            lengths_to_offsets(np.bincount(lines.text, minlength=len(texts))),
        )
        # Round off floating-point noise that depends on the other texts in the batch.
        scores = (weighted / np.maximum(total, 1)).round(12)
        return pa.StructArray.from_arrays(
            [scores, line_scores], ["score", "line_scores"]
        )

    def _potentials(self, lines: LineFeatures) -> np.ndarray:
        """Compute the unary and pairwise log-potentials of all lines, in chunks to bound memory use."""
        potentials = np.empty((2, len(lines.text)))
        for start in range(0, len(lines.text), _LINES_PER_CHUNK):
            context = slice(max(0, start - 1), start + _LINES_PER_CHUNK + 1)
            unary_inputs, pairwise_inputs = _build_model_inputs(
                lines.features[context], lines.text[context]
            )
            chunk = np.array(
                [unary_inputs @ self.line_weights, pairwise_inputs @ self.bond_weights]
            )
            potentials[:, start : start + _LINES_PER_CHUNK] = chunk[
                :, start - context.start :
            ][:, :_LINES_PER_CHUNK]
        return potentials


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_docs: int = 4000,
    max_bytes: int = 16 << 20,
    max_lines: int = 200_000,
    steps: int = 120,
) -> QualityModel:
    """Fit the CRF by maximum likelihood on a sample from `sample_labelled_docs`; label 1 means good.

    Lines inherit their document's label. Documents are concatenated into chains of three so that the
    model also sees label transitions. The sample is truncated after the last document that fits in
    `max_lines`. If there are no labelled lines, the model scores every line 0.5.
    """
    with ScratchSpace(docs.sparkSession, "quality") as scratch:
        sample = (
            sample_labelled_docs(docs, labels, label, max_docs, max_bytes, scratch)
            .toArrow()
            .sort_by("draw")
        )
    texts = sample["text"].cast(pa.large_binary()).to_pylist()
    cumulative_lines = np.cumsum([len(text.splitlines()) for text in texts])
    lines = LineFeatures.of(
        texts[: np.searchsorted(cumulative_lines, max_lines, "right")]
    )
    unary_inputs, pairwise_inputs = _build_model_inputs(
        lines.features, lines.text // _DOCS_PER_CHAIN
    )
    is_good = sample["label"].to_numpy()[lines.text]
    is_same_label = is_good == np.roll(is_good, 1)
    model = QualityModel(
        np.zeros(1 + 3 * _NUM_LINE_FEATURES), np.zeros(1 + _NUM_LINE_FEATURES)
    )

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        """Return expected minus observed feature counts, regularised with a weak Gaussian prior."""
        p_good, p_same = compute_marginals(
            unary_inputs @ model.line_weights, pairwise_inputs @ model.bond_weights
        )
        return (
            (p_good - is_good) @ unary_inputs + model.line_weights / 10,
            (p_same - is_same_label) @ pairwise_inputs + model.bond_weights / 10,
        )

    optimize_with_adam(
        [model.line_weights, model.bond_weights], compute_gradients, [0.3, 0.3], steps
    )
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` (0 to 1) and `line_scores` (the probability that each non-blank line is good).

    Null, empty and blank texts have no lines and score 0. Scores depend only on the text, so identical
    texts score the same. Long texts are not truncated. All rows are kept, and existing columns with
    these names are overwritten.
    """
    return corpus.with_struct_fields(
        docs, _quality_score_column(model, docs.sparkSession)
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the documents that score at least `threshold`, with the schema unchanged."""
    return docs.filter(
        _quality_score_column(model, docs.sparkSession)["score"] >= threshold
    )


def compute_marginals(
    unary: np.ndarray, pairwise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's probability of being good and of sharing the previous line's label.

    Uses the forward-backward algorithm. `unary` holds the log-potentials of being good, and `pairwise`
    those of sharing the previous line's label. A pairwise value of 0 starts a new chain.
    """
    good, same = (
        np.exp(np.clip(values, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        for values in (unary, pairwise)
    )
    transitions = np.array([[same, good], [np.ones_like(good), same * good]])
    forward, backward = np.ones((2, 2, len(good)))
    forward[:, 1:] = _prefix_products(transitions).sum(axis=0)[:, :-1]
    backward[:, :-1] = _prefix_products(transitions.transpose(1, 0, 2)[..., ::-1]).sum(
        axis=0
    )[:, -2::-1]
    joint = forward[:, None] * transitions * backward[None, :]
    joint /= joint.sum(axis=(0, 1))
    return np.minimum(joint[0, 1] + joint[1, 1], 1), joint[0, 0] + joint[1, 1]


def _iter_line_counts(texts: list[bytes]) -> Iterator[tuple]:
    for text_idx, text in enumerate(texts):
        seen = set()
        for line in filter(None, map(bytes.strip, text.splitlines())):
            words = line.split()
            repeats = (
                len(words) - len(set(words)),
                sum(map(eq, words, words[1:])),
                line in seen,
            )
            class_counts = [
                len(line) - len(line.translate(None, byte_class))
                for byte_class in _BYTE_CLASSES
            ]
            yield text_idx, len(line), len(words), line[-1] in b".?", line[
                :1
            ].islower(), *repeats, *class_counts
            seen.add(line)


def _build_model_inputs(
    features: np.ndarray, chain_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the unary and pairwise feature matrices, using only neighbouring lines from the same chain."""
    has_prev = ~run_start_mask(chain_ids)[:, None]
    prev_features = np.where(has_prev, np.roll(features, 1, axis=0), features)
    next_features = np.where(
        np.roll(has_prev, -1), np.roll(features, -1, axis=0), features
    )
    bias = np.ones((len(chain_ids), 1))
    return (
        np.hstack([bias, features, prev_features, next_features]),
        np.hstack([bias, np.abs(features - prev_features)]) * has_prev,
    )


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute the prefix products of 2 x 2 matrices along the last axis, up to scale, in O(log n) vectorised steps."""
    count = matrices.shape[-1]
    if count < 2:
        return matrices
    products = matrices.copy()
    products[..., 1::2] = _prefix_products(
        _normalised_matmul(matrices[..., : count - 1 : 2], matrices[..., 1::2])
    )
    products[..., 2::2] = _normalised_matmul(
        products[..., 1 : count - 1 : 2], matrices[..., 2::2]
    )
    return products


def _normalised_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
    return product / product.sum(axis=(0, 1))


def _quality_score_column(model: QualityModel, spark: SparkSession) -> Column:
    corpus.limit_arrow_batch_size(spark)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.judge(chunk) for chunk in chunk_texts(texts, _CHUNK_BYTES)]
        )

    return arrow_udf(score_batch, "score double, line_scores array<float>")(
        corpus.text_bytes()
    )
