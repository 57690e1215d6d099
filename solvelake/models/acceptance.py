"""Predict the probability that a submission is accepted from its user, problem and language.

The model consists of a table of acceptance counts per factor and a small logistic regression over
their smoothed log-odds. The count tables are applied with joins, so the model scales with the user count.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    rint,
    transform,
    when,
)

from solvelake.analytics.activity import is_accepted, deduplicate_submissions
from solvelake.models.evaluation import DEFAULT_CUTOFF, Evaluation, report
from solvelake.operators.joins import lookup
from solvelake.runtime import run_concurrently, stage
from solvelake.sources.warehouse import Warehouse

FACTORS = ("username", "question_id", "lang", "difficulty")
_PROBABILITY_EPSILON = 1e-6


def predict_acceptance(
    submissions: DataFrame,
    problems: DataFrame,
    folder: str,
    cutoff: str = DEFAULT_CUTOFF,
    prior_weight: float = 10,
    grid_step: float = 0.125,
) -> Evaluation:
    """Train on the judged submissions before `cutoff`, save the model under `folder` and predict the rest.

    Unseen users and problems fall back to the overall acceptance rate, which the baseline always predicts.
    Each factor's rate is smoothed with `prior_weight` pseudo-observations at the overall rate. The
    regression is fitted on all training rows, with their log-odds rounded to multiples of `grid_step`.
    """
    spark = submissions.sparkSession
    is_before_cutoff = col("submitted_at") < lit(cutoff).cast("timestamp_ntz")
    judged_df = submissions.dropna(subset=["status", "question_id"])
    difficulty_df = problems.select("question_id", "difficulty")
    group_cols = ["username", "question_id", "lang"]
    train_df, test_df = (
        deduplicate_submissions(judged_df.filter(condition), *group_cols, is_accepted())
        for condition in (is_before_cutoff, ~is_before_cutoff)
    )
    counts_df = train_df.groupBy(group_cols).agg(
        count("*").alias("tries"), count_if("accepted").alias("wins")
    )
    counts_df = stage(
        lookup(counts_df, difficulty_df, ["question_id"]), "acceptance-cells"
    )
    test_df = lookup(test_df, difficulty_df, ["question_id"])

    model_warehouse = Warehouse(spark, f"{folder}/model")
    sum_exprs = [F.sum("tries").alias("tries"), F.sum("wins").alias("wins")]
    (num_attempts, num_accepted), *factor_tables = run_concurrently(
        spark,
        counts_df.agg(*sum_exprs).fillna(0).first,
        *(
            partial(
                model_warehouse.replace,
                f"by_{factor}",
                counts_df.groupBy(factor).agg(*sum_exprs),
            )
            for factor in FACTORS
        ),
    )
    overall_rate = (num_accepted + 0.5) / (num_attempts + 1)
    with_features = partial(
        _with_features,
        counts=dict(zip(FACTORS, factor_tables)),
        overall=overall_rate,
        prior=prior_weight,
    )

    if 0 < num_accepted < num_attempts:
        regression = _fit_regression(with_features(counts_df), grid_step)
        regression.write().overwrite().save(f"{folder}/model/regression")
        scoring_df = with_features(
            test_df.withColumns({"tries": lit(0), "wins": lit(0)})
        )
        probability = _predict_probability(regression)
    else:
        scoring_df = test_df
        probability = lit(overall_rate)

    predictions = Warehouse(spark, folder).replace(
        "predictions",
        scoring_df.select(
            "submission_id", "accepted", probability.alias("probability")
        ),
    )
    return report(
        predictions,
        "log loss",
        predictions.agg(_log_loss(col("probability")), _log_loss(lit(overall_rate))),
        folder,
    )


def _with_features(
    rows: DataFrame, counts: Mapping[str, DataFrame], overall: float, prior: float
) -> DataFrame:
    """Add a `features` array with each factor's smoothed log-odds of acceptance.

    A row's own `tries` and `wins` are subtracted from its user and problem counts to avoid target
    leakage. Otherwise the regression would overfit to rates that include the outcome it predicts.
    """
    for factor, table in counts.items():
        rows = lookup(
            rows,
            table.toDF(factor, "all_tries", "all_wins"),
            [factor],
            match_nulls=True,
        )
        attempts, accepted = (
            coalesce(f"all_{name}", lit(0)) for name in ("tries", "wins")
        )
        if factor in ("username", "question_id"):
            attempts = attempts - col("tries")
            accepted = accepted - col("wins")
        odds = (accepted + prior * overall) / (
            attempts - accepted + prior * (1 - overall)
        )
        rows = rows.withColumn(f"odds_{factor}", log(odds)).drop(
            "all_tries", "all_wins"
        )
    return rows.withColumn("features", array(*(f"odds_{factor}" for factor in counts)))


def _fit_regression(counts_df: DataFrame, grid_step: float) -> LogisticRegressionModel:
    """Fit on counts aggregated by binned features, so that the cost of a solver pass doesn't grow with the data."""
    binned_features = transform(
        "features", lambda log_odds: rint(log_odds / grid_step) * grid_step
    ).alias("features")
    label_counts = create_map(
        lit(1.0), F.sum("wins"), lit(0.0), F.sum("tries") - F.sum("wins")
    )
    binned_df = (
        counts_df.groupBy(binned_features)
        .agg(label_counts.alias("outcomes"))
        .select("features", explode("outcomes"))
    )
    examples = stage(
        binned_df.toDF("features", "label", "weight").filter(col("weight") > 0),
        "acceptance-examples",
    )
    regression = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4)
    return regression.fit(
        examples.withColumn("features", array_to_vector(col("features")))
    )


def _predict_probability(regression: LogisticRegressionModel) -> Column:
    """Return the predicted probability, clipped away from 0 and 1.

    The weights are rounded to six decimals to remove floating-point noise caused by summation order.
    """
    terms = (
        round(float(weight), 6) * col("features")[i]
        for i, weight in enumerate(regression.coefficients)
    )
    probability = 1 / (1 + exp(-sum(terms, lit(round(regression.intercept, 6)))))
    return least(
        greatest(probability, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )


def _log_loss(probability: Column) -> Column:
    return -avg(log(when(col("accepted"), probability).otherwise(1 - probability)))
