"""Results of evaluating a model on held-out data."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

# Models of the submission log are trained on data before this date and evaluated on the rest.
DEFAULT_CUTOFF = "2024-10-01"


@dataclass(frozen=True)
class Evaluation:
    """Output rows and the held-out `metric` of a model and a naive baseline. Both values are None without held-out rows."""

    rows: DataFrame
    metric: str
    model: float | None
    baseline: float | None


def report(
    predictions: DataFrame, metric: str, scores: DataFrame, folder: str
) -> Evaluation:
    """Log and save `scores`, a single row with the model's and the baseline's metric values."""
    path = f"{folder}/evaluation"
    scores.toDF("model", "baseline").selectExpr(
        f"'{metric}' AS metric", "*"
    ).write.mode("overwrite").json(path)
    model_score, baseline_score = (
        predictions.sparkSession.read.schema("model double, baseline double")
        .json(path)
        .first()
    )
    log.info(
        "Held-out %s: %s, against %s for the baseline",
        metric,
        model_score,
        baseline_score,
    )
    return Evaluation(predictions, metric, model_score, baseline_score)
