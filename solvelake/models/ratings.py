"""Estimate user skill and problem hardness on a common scale with a Rasch model of first attempts.

A user of skill s solves a problem of hardness h on the first attempt with probability 1 / (1 + exp(h - s)).
The estimates minimise the negative log likelihood plus half the sum of all squared s and h. That
objective's Hessian is the identity plus a graph Laplacian, so each estimate's error is at most the
largest absolute gradient entry. The stopping criterion is therefore an error bound.

User data is never collected to the driver. Given the hardness vector, each task solves for its users'
skills exactly and aggregates the gradient per problem; L-BFGS then updates only that vector. It takes
8 bytes per problem in the catalogue, regardless of the number of users and submissions.
"""

from __future__ import annotations

import logging
import math
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, min_by, struct

from solvelake.analytics.activity import is_accepted
from solvelake.operators.joins import lookup
from solvelake.operators.ranking import with_row_number
from solvelake.runtime import checkpoint, register_pickle_by_value, stage

register_pickle_by_value(__name__)
log = logging.getLogger(__name__)

MEAN_RATING = 1500
RATING_SCALE = 400 / math.log(10)
_MAX_PASSES = 1000


def first_attempts(submissions: DataFrame) -> DataFrame:
    """Return one row per user and problem, with `success` 1 if the first judged submission was accepted, else 0."""
    judged_df = submissions.dropna(subset=["status", "question_id"])
    first_outcome = min_by(
        is_accepted().cast("int"), struct("submitted_at", "submission_id")
    )
    return judged_df.groupBy("question_id", "username").agg(
        first_outcome.alias("success")
    )


def fit_ratings(submissions: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return one row per user and one per problem, with first-attempt and success counts and a `rating`.

    Every rating is within `tolerance` points of the exact optimum.
    """
    attempts = stage(first_attempts(submissions), "first-attempts")
    problems = with_row_number(
        _aggregate_attempts(attempts, "question_id"), ["question_id"]
    )
    entity_estimates = zip(
        ("user", "problem"),
        ("username", "question_id"),
        _fit(attempts, problems, tolerance / RATING_SCALE),
    )
    users, problems = (
        estimates_df.select(
            lit(entity).alias("entity"),
            col(key).cast("string").alias("name"),
            "attempts",
            "successes",
            (MEAN_RATING + RATING_SCALE * col("estimate")).alias("rating"),
        )
        for entity, key, estimates_df in entity_estimates
    )
    return users.union(problems)


def _aggregate_attempts(
    attempts: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    return attempts.groupBy(key).agg(
        count("*").alias("attempts"), F.sum("success").alias("successes"), *extra_aggs
    )


@dataclass(frozen=True)
class _ObjectiveState:
    """The objective's gradient and curvature at one hardness vector, with all skills at their optimum."""

    hardness: np.ndarray
    gradient: np.ndarray
    curvature: np.ndarray
    shift_curvature: float

    def newton_step(self, gradient: np.ndarray) -> np.ndarray:
        """Apply an approximate inverse Hessian: a diagonal term plus the flat direction that shifts all ratings equally."""
        return gradient / self.curvature + gradient.sum() / self.shift_curvature


def _fit(
    attempts: DataFrame, problems: DataFrame, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    problems = problems.withColumn("index", (col("position") - 1).cast("int"))
    indexed_attempts = lookup(
        attempts, problems.select("question_id", "index"), ["question_id"]
    )
    # A user has at most one first attempt per problem, so the list is never longer than the hardness vector.
    users = checkpoint(
        _aggregate_attempts(
            indexed_attempts, "username", collect_list("index").alias("problems")
        )
    )
    successes = (
        problems.select("index", "successes")
        .toArrow()
        .sort_by("index")["successes"]
        .to_numpy()
    )

    def evaluate(hardness: np.ndarray) -> _ObjectiveState:
        sums = (
            users.select("successes", "problems")
            .mapInArrow(
                partial(_compute_problem_partial_sums, hardness),
                "index long, expected double, curvature double, shift double",
            )
            .groupBy("index")
            .sum("expected", "curvature", "shift")
        )
        _, expected, curvature, shift = (
            column.to_numpy() for column in sums.toArrow().sort_by("index").columns
        )
        return _ObjectiveState(
            hardness,
            hardness + successes - expected,
            1 + curvature,
            len(hardness) + shift.sum(),
        )

    hardness = _minimise_lbfgs(evaluate, np.zeros(len(successes)), tolerance)

    def with_skill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns(["problems"]).append_column(
                "estimate", pa.array(_solve_skills(hardness, batch)[0])
            )

    def with_hardness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "estimate", pa.array(hardness[batch["index"].to_numpy()])
            )

    return (
        users.mapInArrow(
            with_skill, users.drop("problems").withColumn("estimate", lit(0.0)).schema
        ),
        problems.mapInArrow(
            with_hardness, problems.withColumn("estimate", lit(0.0)).schema
        ),
    )


def _solve_skills(
    hardness: np.ndarray, users: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return each user's optimal skill, and each attempt's user index, problem index and success probability."""
    problem_idx = users["problems"].flatten().to_numpy()
    user_idx = np.repeat(
        np.arange(len(users)), users["problems"].value_lengths().to_numpy()
    )
    successes = users["successes"].to_numpy()
    skill = np.zeros(len(users))
    while True:
        probability = 1 / (1 + np.exp(hardness[problem_idx] - skill[user_idx]))
        step = (skill + np.bincount(user_idx, probability) - successes) / (
            1 + np.bincount(user_idx, probability * (1 - probability))
        )
        if np.abs(step).max(initial=0) < 1e-11:
            return skill, user_idx, problem_idx, probability
        # The curvature changes by at most a factor of e per unit, so this damped Newton step cannot overshoot.
        skill = skill - np.sign(step) * np.log1p(np.abs(step))


def _compute_problem_partial_sums(
    hardness: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sums of expected successes and curvature terms per problem."""
    sums = np.zeros((3, len(hardness)))
    for users in batches:
        _, user_idx, problem_idx, probability = _solve_skills(hardness, users)
        variance = probability * (1 - probability)
        skill_sensitivity = variance / (1 + np.bincount(user_idx, variance))[user_idx]
        for total, values in zip(
            sums, (probability, variance * (1 - skill_sensitivity), skill_sensitivity)
        ):
            total += np.bincount(problem_idx, values, len(hardness))
    seen_problems = np.flatnonzero(sums[0])
    yield pa.record_batch(
        [seen_problems, *sums[:, seen_problems]],
        names=["index", "expected", "curvature", "shift"],
    )


def _minimise_lbfgs(
    evaluate: Callable[[np.ndarray], _ObjectiveState],
    initial_hardness: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise the objective with preconditioned L-BFGS (Nocedal, 1980). Each evaluation is one pass over the users."""
    state = evaluate(initial_hardness)
    history = deque(maxlen=10)
    for _ in range(_MAX_PASSES):
        error_bound = np.abs(state.gradient).max(initial=0)
        log.info("Ratings are within %.3g points", error_bound * RATING_SCALE)
        if error_bound <= tolerance:
            return state.hardness
        direction, alphas = -state.gradient, []
        for step, gradient_delta in reversed(history):
            alphas.append(step @ direction / (step @ gradient_delta))
            direction = direction - alphas[-1] * gradient_delta
        direction = state.newton_step(direction)
        for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - gradient_delta @ direction / (step @ gradient_delta)) * step
            )
        next_state = evaluate(state.hardness + direction)
        while next_state.gradient @ direction > -0.5 * (state.gradient @ direction):
            direction = direction / 2
            next_state = evaluate(state.hardness + direction)
        history.append((direction, next_state.gradient - state.gradient))
        state = next_state
    raise RuntimeError(f"The ratings did not converge in {_MAX_PASSES} passes.")
