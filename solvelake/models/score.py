"""Predict a user's leaderboard score from the six tried and accepted counts."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, sqrt, stddev_pop

from solvelake.functions.text import all_of, whole_number
from solvelake.models.evaluation import Evaluation, report
from solvelake.operators.ranking import min_row_per_key
from solvelake.runtime import stage
from solvelake.sources.tables import (
    ACCEPTED_COUNT_COLUMNS,
    SOLVED_COUNT_COLUMNS,
    TRIED_COUNT_COLUMNS,
)

HOLDOUT_INTERVAL = 5

# Counts span orders of magnitude, so they are log-transformed and used alongside smoothed success rates.
_FEATURES = {
    **{f"log_{name}": f"log1p({name})" for name in SOLVED_COUNT_COLUMNS},
    **{
        f"rate_{tried}": f"({accepted} + 1D) / (greatest({tried}, {accepted}) + 2D)"
        for tried, accepted in zip(TRIED_COUNT_COLUMNS, ACCEPTED_COUNT_COLUMNS)
    },
    "is_blank": f"double(greatest({', '.join(SOLVED_COUNT_COLUMNS)}) = 0)",
}


def labelled_users(ranked_users: DataFrame, solved_stats: DataFrame) -> DataFrame:
    """Return each user's first leaderboard row with a numeric `score`, joined with the maximum of each valid count."""
    scores_df = ranked_users.select(
        "username", "line_no", whole_number("score").alias("score")
    ).dropna()
    counts_df = (
        solved_stats.withColumns(
            {name: whole_number(name) for name in SOLVED_COUNT_COLUMNS}
        )
        .filter(all_of(col(name) >= 0 for name in SOLVED_COUNT_COLUMNS))
        .groupBy("username")
        .agg(*(F.max(name).alias(name) for name in SOLVED_COUNT_COLUMNS))
    )
    return min_row_per_key(scores_df, ["username"], ["line_no"]).join(
        counts_df, "username"
    )


def predict_score(
    ranked_users: DataFrame, solved_stats: DataFrame, folder: str
) -> Evaluation:
    """Fit a ridge regression, save it under `folder` and predict the held-out users on every fifth leaderboard line.

    Fitting takes one pass over the users. The baseline predicts the mean score of the training set.
    """
    users = stage(labelled_users(ranked_users, solved_stats), "labelled-users")
    is_held_out = col("line_no") % HOLDOUT_INTERVAL == 0
    train_df = users.filter(~is_held_out)
    test_df = users.filter(is_held_out)
    mean_score, score_stddev = train_df.agg(avg("score"), stddev_pop("score")).first()
    baseline = lit(mean_score or 0.0)

    if score_stddev:
        features_sql = ", ".join(
            f"{formula} AS {name}" for name, formula in _FEATURES.items()
        )
        stages = [
            SQLTransformer(statement=f"SELECT *, {features_sql} FROM __THIS__"),
            VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
            GeneralizedLinearRegression(
                labelCol="score",
                predictionCol="predicted_score",
                regParam=1e-3 * score_stddev,
            ),
        ]
        model = Pipeline(stages=stages).fit(train_df)
        model.write().overwrite().save(f"{folder}/model")
        scored_df = model.transform(test_df)
    else:
        scored_df = test_df.withColumn("predicted_score", baseline)

    predictions = scored_df.select("username", "score", "predicted_score")
    rmse_exprs = (
        sqrt(avg((prediction - col("score")) ** 2))
        for prediction in (col("predicted_score"), baseline)
    )
    return report(
        predictions, "root mean squared error", predictions.agg(*rmse_exprs), folder
    )
