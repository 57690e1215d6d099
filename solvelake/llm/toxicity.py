"""Toxicity classifier based on a bag of subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

A text is represented by the mean embedding of its words' character n-grams, and a linear softmax
layer maps that mean to a probability. The embeddings and softmax layer are trained jointly. An
unseen misspelling still shares most n-grams, and so most embeddings, with the intended word.

A few words in a hundred can make a text toxic, and their signal would be lost among millions of
trainable embeddings. Spark therefore counts every n-gram by label first, and only the most
discriminative ones get an embedding. The rest are zero vectors that still count towards the mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc, greatest, lit, log

from solvelake.llm import corpus
from solvelake.llm.arrays import lengths_to_offsets, chunk_batches, run_start_mask
from solvelake.llm.training import optimize_with_adam, sample_labelled_docs
from solvelake.runtime import ScratchSpace

NGRAM_SIZES = (3, 4, 5, 6)
_BUCKET_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_PER_CHUNK = 1 << 17
_TEXTS_PER_CHUNK = 256


@dataclass(frozen=True)
class ToxicityModel:
    """The hash `buckets` and `embeddings` of the selected n-grams, and a softmax layer over the mean embedding."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def forward(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean embedding and the (harmless, toxic) probabilities for each feature vector."""
        hidden = features @ self.embeddings
        logits = hidden @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_docs: int = 12_000,
    max_bytes: int = 64 << 20,
    grams: int = 1024,
    dimensions: int = 16,
    steps: int = 150,
) -> ToxicityModel:
    """Train on a labelled sample of at most `max_docs` documents and `max_bytes` of text; label 1 is toxic.

    The `grams` most discriminative n-grams get embeddings. Only the feature vectors, at most
    `max_docs` x `grams` values, are collected to the driver. With no labelled documents, every text scores 0.5.
    """
    with ScratchSpace(docs.sparkSession, "toxicity") as scratch:
        sample_df = sample_labelled_docs(
            docs, labels, label, max_docs, max_bytes, scratch
        )
        top_ngrams = _select_top_ngrams(sample_df, grams)
        buckets = top_ngrams["bucket"].to_numpy()
        features_df = sample_df.mapInArrow(
            partial(_vectorize_batches, buckets=buckets),
            "draw long, label int, bag binary",
        )
        examples = features_df.toArrow().sort_by("draw")
    features = np.frombuffer(b"".join(examples["bag"].to_pylist()), np.float32).reshape(
        len(examples), len(buckets)
    )
    return train(
        buckets,
        top_ngrams["evidence"].to_numpy(),
        features,
        examples["label"].to_numpy(),
        dimensions,
        steps,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability that the text is toxic.

    A null text, or one without words, has a zero mean embedding and is scored by the bias alone.
    The score depends only on the text, so identical texts get identical scores. Long texts are not
    truncated. All rows are kept, and any existing `score` column is replaced.
    """
    corpus.limit_arrow_batch_size(docs.sparkSession)

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vectorizer = _NgramVectorizer(model.buckets)
        for texts in batches:
            chunks = (
                texts[start : start + _TEXTS_PER_CHUNK]
                for start in range(0, len(texts), _TEXTS_PER_CHUNK)
            )
            yield pa.array(
                np.concatenate(
                    [model.forward(vectorizer.bags(chunk))[1][:, 1] for chunk in chunks]
                ).round(12)
            )

    return docs.withColumn("score", arrow_udf(score_batches, "double")(corpus.text()))


def train(
    buckets: np.ndarray,
    g_scores: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    dimensions: int,
    steps: int,
) -> ToxicityModel:
    """Fit the embeddings and softmax layer by cross-entropy, scaling each n-gram's learning rate by its G-test score."""
    weights = np.random.default_rng(0).normal(size=(dimensions, 2)).astype(np.float32)
    model = ToxicityModel(
        buckets,
        np.zeros((len(buckets), dimensions), np.float32),
        weights,
        np.zeros(2, np.float32),
    )
    targets = np.eye(2, dtype=np.float32)[labels]

    def compute_gradients() -> tuple[np.ndarray, ...]:
        hidden, probabilities = model.forward(features)
        errors = probabilities - targets
        return (
            (features.T @ errors) @ model.weights.T,
            hidden.T @ errors,
            errors.sum(axis=0),
        )

    lr_scale = (g_scores / g_scores.max(initial=1e-9))[:, None]
    optimize_with_adam(
        [model.embeddings, model.weights, model.bias],
        compute_gradients,
        [10 * lr_scale, 0.05, 0.2],
        steps,
    )
    return model


def _select_top_ngrams(sample_df: DataFrame, limit: int) -> pa.Table:
    """Return the `bucket` and G-test score (`evidence`) of the n-grams whose presence depends most on the label."""
    label_counts = dict(sample_df.groupBy("label").count().collect())
    num_harmless = label_counts.get(0, 0)
    num_toxic = label_counts.get(1, 0)
    counts = sample_df.mapInArrow(
        _count_ngrams, "bucket long, harmless long, toxic long"
    ).groupBy("bucket")
    counts = counts.agg(
        F.sum("harmless").alias("harmless"), F.sum("toxic").alias("toxic")
    )

    def entropy(*class_counts):
        terms = [
            count * log(greatest(count, lit(1)))
            for count in (sum(class_counts), *class_counts)
        ]
        return terms[0] - sum(terms[1:])

    split_entropy = entropy(counts.harmless, counts.toxic) + entropy(
        num_harmless - counts.harmless, num_toxic - counts.toxic
    )
    g_score = greatest(
        entropy(lit(num_harmless), lit(num_toxic)) - split_entropy, lit(0.0)
    )
    ranked_df = counts.select("bucket", g_score.alias("evidence")).orderBy(
        desc("evidence"), "bucket"
    )
    return ranked_df.limit(limit).toArrow()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's document frequency among the harmless and toxic texts of one partition."""
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    for chunk in chunk_batches(batches, _CHARS_PER_CHUNK):
        pairs = np.empty(0, np.int64)
        for text_ids, bucket_ids in _hash_ngrams(chunk["text"]):
            pairs = np.sort(np.append(pairs, text_ids << _BUCKET_BITS | bucket_ids))
            pairs = pairs[run_start_mask(pairs)]
        text_ids, bucket_ids = np.divmod(pairs, 1 << _BUCKET_BITS)
        np.add.at(
            counts.ravel(),
            chunk["label"].to_numpy()[text_ids] << _BUCKET_BITS | bucket_ids,
            np.int32(1),
        )
    seen_buckets = np.flatnonzero(counts[0] | counts[1])
    yield pa.record_batch(
        [seen_buckets, *counts[:, seen_buckets].astype(np.int64)],
        names=["bucket", "harmless", "toxic"],
    )


def _vectorize_batches(
    batches: Iterator[pa.RecordBatch], buckets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    vectorizer = _NgramVectorizer(buckets)
    for chunk in chunk_batches(batches, _CHARS_PER_CHUNK):
        serialized = [
            vector.tobytes()
            for vector in vectorizer.bags(chunk["text"]).astype(np.float32)
        ]
        yield pa.record_batch(
            {
                "draw": chunk["draw"],
                "label": chunk["label"],
                "bag": pa.array(serialized, pa.binary()),
            }
        )


class _NgramVectorizer:
    """Converts texts to bag-of-n-grams vectors: each given bucket's count divided by the text's total n-gram count."""

    def __init__(self, buckets: np.ndarray) -> None:
        self._width = len(buckets) + 1
        self._columns = np.zeros(1 << _BUCKET_BITS, np.min_scalar_type(self._width))
        self._columns[buckets] = np.arange(1, self._width)

    def bags(self, texts: pa.Array) -> np.ndarray:
        counts = np.zeros(len(texts) * self._width)
        for text_ids, bucket_ids in _hash_ngrams(texts):
            counts += np.bincount(
                text_ids * self._width + self._columns.take(bucket_ids),
                minlength=len(counts),
            )
        counts = counts.reshape(len(texts), self._width)
        return counts[:, 1:] / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash bucket of every n-gram, in chunks of bounded size.

    Words are lowercased runs of letters and digits. An n-gram may include the boundary before and
    after its word, so that prefixes and suffixes get distinct n-grams.
    """
    lowered = [f" {text.lower()} " for text in texts.to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in lowered])
    max_ngram_size = max(NGRAM_SIZES)
    joined = "".join(lowered) + " " * max_ngram_size
    for start in range(0, offsets[-1], _CHARS_PER_CHUNK):
        num_chars = min(_CHARS_PER_CHUNK, offsets[-1] - start)
        chars = np.frombuffer(
            joined[start : start + num_chars + max_ngram_size].encode("utf-32-le"),
            "<u4",
        )
        is_alnum = np.char.isalnum(chars.view("<U1"))
        chars = chars * is_alnum
        char_text_ids = np.repeat(
            np.arange(len(lowered)), np.diff(np.clip(offsets, start, start + num_chars))
        )
        hashes = chars[:num_chars] + 1
        in_word = np.ones(num_chars, bool)
        text_ids = []
        bucket_ids = []
        for size in range(2, max_ngram_size + 1):
            hashes = hashes * _HASH_MULTIPLIER
            hashes = (hashes ^ hashes >> 15) + chars[size - 1 : size - 1 + num_chars]
            if size in NGRAM_SIZES:
                text_ids.append(char_text_ids[in_word])
                bucket_ids.append(
                    hashes[in_word] * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS
                )
            in_word &= is_alnum[size - 1 : size - 1 + num_chars]
        yield np.concatenate(text_ids), np.concatenate(bucket_ids)
