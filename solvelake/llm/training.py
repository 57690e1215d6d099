"""Size-bounded sampling of training data and an Adam optimiser for fitting classifiers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from solvelake.llm import corpus
from solvelake.runtime import ScratchSpace


def is_held_out(num_folds: int = 4, test_fold: int = 2) -> Column:
    """Return whether the CRC-32 of `doc_id`, cast to a string, falls in the test fold. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(test_fold)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_docs: int,
    max_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Sample at most `max_docs` documents and `max_bytes` of text as `text`, 0/1 `label` and a unique hash, `draw`.

    Documents are sampled by a hash of their id, so the result doesn't depend on partitioning. Null
    ids, labels other than 0 and 1, ids with conflicting labels, and texts larger than a tenth of
    `max_bytes` are excluded.
    """
    label_value = col(label_col).cast("int")
    labels_by_doc = labels.filter(
        col("doc_id").isNotNull() & label_value.isin(0, 1)
    ).groupBy(corpus.doc_id())
    consistent_labels = labels_by_doc.agg(
        F.min(label_value).alias("label"), F.max(label_value).alias("other")
    ).filter("label = other")
    # Small enough to broadcast: at most `max_docs` rows of two numeric columns.
    sampled_labels = broadcast(
        consistent_labels.select("doc_id", "label")
        .orderBy(xxhash64("doc_id"))
        .limit(max_docs)
    )
    texts = docs.select(corpus.doc_id(), corpus.text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    texts = texts.withColumns(
        {"draw": xxhash64("doc_id", "text"), "n_bytes": octet_length("text")}
    )
    texts = texts.filter(col("n_bytes") <= max_bytes // 10).dropDuplicates(["draw"])
    texts = scratch.stage(texts, "sample")

    sizes = texts.select("draw", "n_bytes").orderBy("draw").limit(max_docs).collect()
    hashes_in_budget = [
        row.draw
        for row, total in zip(sizes, accumulate(row.n_bytes for row in sizes))
        if total <= max_bytes
    ]
    return texts.filter(col("draw") <= max(hashes_in_budget, default=None)).select(
        "draw", "label", "text"
    )


def optimize_with_adam(
    parameters: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    learning_rates: Sequence[float | np.ndarray],
    steps: int,
) -> None:
    """Update `parameters` in place with Adam (Kingma and Ba, 2015), decaying the learning rates linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        scale = (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for parameter, gradient, lr, m, v in zip(
            parameters,
            compute_gradients(),
            learning_rates,
            first_moments,
            second_moments,
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            parameter -= lr * scale * m / (np.sqrt(v) + 1e-12)
