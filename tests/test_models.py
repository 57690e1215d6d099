"""Validate the models against an exact solver, their definitions and held-out data."""

import json
import math
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, expr, when

from solvelake.models import acceptance, ratings, recommendations, score, segments
from solvelake.plans import models
from solvelake.sources.tables import read_tables
from solvelake.sources.warehouse import Warehouse
from tests.brute_force import SOLVED_COUNT_FIELDS, parse_int
from tests.support import assert_same_rows, at, create_df, read_rows

CUTOFF = datetime(2024, 10, 1)


def compute_exact_ratings(submissions: list[dict]) -> dict[tuple, tuple]:
    """Return (attempts, successes, rating) per (entity, name), using Newton's method with a dense Hessian."""
    first_attempts = {}
    for row in sorted(
        submissions, key=lambda row: (row["submitted_at"], row["submission_id"])
    ):
        if row["status"] is not None and row["question_id"] is not None:
            pair = ("user", row["username"]), ("problem", str(row["question_id"]))
            first_attempts.setdefault(pair, row["status"] == "Accepted")
    index = {
        key: n for n, key in enumerate({key for pair in first_attempts for key in pair})
    }
    user_idx, problem_idx = (
        np.array([[index[key] for key in pair] for pair in first_attempts], int)
        .reshape(-1, 2)
        .T
    )
    success = np.array(list(first_attempts.values()), float)
    estimate = np.zeros(len(index))

    def sum_by(indices, values=None):
        return np.bincount(indices, values, len(index))

    for _ in range(8):
        prob = 1 / (1 + np.exp(estimate[problem_idx] - estimate[user_idx]))
        variance = prob * (1 - prob)
        hessian = np.diag(
            1 + sum_by(user_idx, variance) + sum_by(problem_idx, variance)
        )
        hessian[user_idx, problem_idx] = hessian[problem_idx, user_idx] = -variance
        gradient = (
            estimate
            + sum_by(user_idx, prob - success)
            - sum_by(problem_idx, prob - success)
        )
        estimate -= np.linalg.solve(hessian, gradient)
    rating = 1500 + 400 * estimate / math.log(10)
    stats = (
        sum_by(user_idx) + sum_by(problem_idx),
        sum_by(user_idx, success) + sum_by(problem_idx, success),
        rating,
    )
    return dict(zip(index, zip(*stats)))


def assert_exact_ratings(ratings_df, submissions: list[dict], tolerance: float) -> None:
    rows = ratings_df.collect()
    expected = compute_exact_ratings(submissions)
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        assert row[2:] == pytest.approx(expected[row[:2]], abs=tolerance)


def test_ratings_converge_to_exact_solution(spark, data_dir):
    assert_exact_ratings(
        models.skill_difficulty_fit(spark, data_dir),
        read_rows(data_dir, "submissions"),
        0.01,
    )


def test_ratings_converge_for_disconnected_groups_with_uniform_outcomes(spark):
    outcomes = [("ace", n, "Accepted") for n in range(300)] + [
        (f"u{n}", 500, "Wrong Answer") for n in range(300)
    ]
    attempts = [
        (n, user, problem, at(), status)
        for n, (user, problem, status) in enumerate(outcomes)
    ]
    submissions_df = create_df(spark, "submissions", attempts)
    assert_exact_ratings(
        ratings.fit_ratings(submissions_df),
        [row.asDict() for row in submissions_df.collect()],
        0.01,
    )


def compute_expected_scores(data_dir: str) -> tuple[dict, dict]:
    """Return the actual scores by username for the training and held-out sets."""
    rows = read_rows(data_dir, "solved_stats")
    user_counts = [
        (row["username"], [parse_int(row[name]) for name in SOLVED_COUNT_FIELDS])
        for row in rows
    ]
    valid_users = {
        name for name, counts in user_counts if None not in counts and min(counts) >= 0
    }
    first_lines = {}
    for line in sorted(
        read_rows(data_dir, "ranked_users"), key=lambda line: line["line_no"]
    ):
        if (
            line["username"] in valid_users - {None}
            and parse_int(line["score"]) is not None
        ):
            first_lines.setdefault(line["username"], line)
    return tuple(
        {
            name: parse_int(line["score"])
            for name, line in first_lines.items()
            if (line["line_no"] % 5 == 0) == held_out
        }
        for held_out in (False, True)
    )


def test_every_held_out_user_gets_a_finite_score(spark, data_dir):
    rows = models.predict_score(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], compute_expected_scores(data_dir)[1].items()
    )
    assert all(math.isfinite(row.predicted_score) for row in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_score_model_beats_mean_baseline_and_is_saved(spark, samples, tmp_path, scale):
    tables = read_tables(spark, f"{samples}/{scale}", "ranked_users", "solved_stats")
    result = score.predict_score(*tables, str(tmp_path))
    training, held_out = (
        np.array(list(split.values()))
        for split in compute_expected_scores(f"{samples}/{scale}")
    )
    errors = np.array(
        [row.score - row.predicted_score for row in result.rows.collect()]
    )
    assert result.model == pytest.approx(np.sqrt(np.mean(errors**2)))
    assert result.baseline == pytest.approx(
        np.sqrt(np.mean((held_out - training.mean()) ** 2))
    )
    assert result.model <= 0.85 * result.baseline

    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    predictions_df = loaded_model.transform(
        score.labelled_users(*tables).filter("line_no % 5 = 0")
    )
    assert_same_rows(predictions_df.select(result.rows.columns), result.rows.collect())
    (report_path,) = (tmp_path / "evaluation").glob("part-*")
    assert json.loads(report_path.read_text())["baseline"] == result.baseline


def test_every_held_out_submission_gets_a_probability(spark, data_dir):
    rows = models.predict_acceptance(spark, data_dir).collect()
    judged = (
        row
        for row in read_rows(data_dir, "submissions")
        if None not in (row["status"], row["question_id"])
    )
    held_out = {
        (row["submission_id"], row["status"] == "Accepted")
        for row in judged
        if row["submitted_at"] >= CUTOFF
    }
    assert_same_rows([row[:2] for row in rows], held_out)
    assert all(0 < row.probability < 1 for row in rows)


def test_acceptance_model_beats_base_rate_without_label_leakage(
    spark, samples, tmp_path
):
    submissions, problems = read_tables(
        spark, f"{samples}/sf0.01", "submissions", "problems"
    )
    result = acceptance.predict_acceptance(
        submissions, problems, str(tmp_path / "true")
    )
    rows = result.rows.collect()
    log_losses = [
        -math.log(row.probability if row.accepted else 1 - row.probability)
        for row in rows
    ]
    assert result.model == pytest.approx(np.mean(log_losses))
    assert result.model <= 0.95 * result.baseline

    is_held_out = expr(
        "submitted_at >= TIMESTAMP_NTZ '2024-10-01' AND status IS NOT NULL"
    )
    relabelled_df = submissions.withColumn(
        "status", when(is_held_out, "Accepted").otherwise(col("status"))
    )
    relabelled_rows = acceptance.predict_acceptance(
        relabelled_df, problems, str(tmp_path / "altered")
    ).rows.collect()
    assert {row[0]: row[2] for row in relabelled_rows} == {
        row[0]: row[2] for row in rows
    }


def split_solves_at_cutoff(data_dir: str) -> tuple[set, dict, dict]:
    """Return the catalogue's question IDs and each user's solved problems, split into before and on/after the cutoff."""
    catalogue = {problem["question_id"] for problem in read_rows(data_dir, "problems")}
    before, after = defaultdict(set), defaultdict(set)
    for row in read_rows(data_dir, "submissions"):
        if row["status"] == "Accepted" and row["question_id"] in catalogue:
            (before if row["submitted_at"] < CUTOFF else after)[row["username"]].add(
                row["question_id"]
            )
    return catalogue, before, after


def test_recommends_ten_unsolved_problems_per_user(spark, data_dir):
    catalogue, before, _ = split_solves_at_cutoff(data_dir)
    recs_by_user = defaultdict(list)
    for row in sorted(models.recommend_problems(spark, data_dir).collect()):
        recs_by_user[row.username].append(row)
    assert recs_by_user.keys() == before.keys()
    for name, rows in recs_by_user.items():
        _, positions, question_ids, scores = zip(*rows)
        assert positions == tuple(range(1, 11))
        assert len(set(question_ids) & (catalogue - before[name])) == 10
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )


def test_recommends_fewer_problems_only_when_catalogue_is_exhausted(spark, tmp_path):
    solved = [("all", n) for n in range(12)] + [("most", n) for n in range(9)]
    submissions = create_df(
        spark,
        "submissions",
        [(n, *pair, at(), "Accepted") for n, pair in enumerate(solved)],
    )
    problems = create_df(spark, "problems", [(n,) for n in range(12)])
    recs_df = recommendations.recommend_problems(
        submissions, problems, str(tmp_path)
    ).rows
    assert_same_rows(
        recs_df.select("username", "question_id"),
        [("most", 9), ("most", 10), ("most", 11)],
    )


def test_recommendations_beat_popularity_baseline(spark, samples, tmp_path):
    catalogue, before, after = split_solves_at_cutoff(f"{samples}/sf0.1")
    solver_counts = Counter(problem for solved in before.values() for problem in solved)
    by_popularity = sorted(
        catalogue, key=lambda problem: (-solver_counts[problem], problem)
    )
    baseline = {
        name: [p for p in by_popularity[: len(solved) + 10] if p not in solved][:10]
        for name, solved in before.items()
    }
    tables = read_tables(spark, f"{samples}/sf0.1", "submissions", "problems")
    result = recommendations.recommend_problems(*tables, str(tmp_path))
    assert result.baseline == sum(
        len(after[name].intersection(question_ids))
        for name, question_ids in baseline.items()
    )
    assert result.model == sum(
        row.question_id in after[row.username] for row in result.rows.collect()
    )
    assert result.model > 1.1 * result.baseline


def check_segment_distances(
    rows: list, language_stats: list[dict]
) -> tuple[float, float]:
    """Check each row against the segment definition and return the within-cluster and total sums of squares."""
    counts = defaultdict(Counter)
    for name, language, solved in map(dict.values, language_stats):
        if None not in (name, language) and (parse_int(solved) or 0) > 0:
            counts[name] |= Counter({language: parse_int(solved)})
    languages = sorted(
        {language for user_counts in counts.values() for language in user_counts}
    )
    assert sorted(row.username for row in rows) == sorted(counts)
    shares = {
        name: np.array([user_counts[key] for key in languages]) / user_counts.total()
        for name, user_counts in counts.items()
    }
    assert len({(tuple(shares[row.username]), row.segment) for row in rows}) == len(
        set(map(tuple, shares.values()))
    )
    for segment in {row.segment for row in rows}:
        assert 0 <= segment < 8
        members = [row for row in rows if row.segment == segment]
        centroid = np.mean([shares[row.username] for row in members], axis=0)
        for row in members:
            assert row.main_language == languages[shares[row.username].argmax()]
            assert row.distance == pytest.approx(
                ((shares[row.username] - centroid) ** 2).sum(), abs=1e-12
            )
    share_matrix = np.array(list(shares.values()) or [[0.0]])
    return (
        sum(row.distance for row in rows),
        ((share_matrix - share_matrix.mean(axis=0)) ** 2).sum(),
    )


def test_segments_explain_at_least_half_the_variance(spark, data_dir):
    rows = models.language_segments(spark, data_dir).collect()
    within_ss, total_ss = check_segment_distances(
        rows, read_rows(data_dir, "language_stats")
    )
    assert within_ss <= total_ss / 2


def test_segment_centroids_are_written_and_exact_with_many_languages(spark, tmp_path):
    usage = [
        (f"u{n}", name, count)
        for n in range(200)
        for name, count in ((f"rare{n}", "1"), (f"main{n % 4}", "9"))
    ]
    stats_df = create_df(spark, "language_stats", usage)
    warehouse = Warehouse(spark, str(tmp_path))
    rows = segments.language_segments(stats_df, warehouse).collect()
    within_ss, total_ss = check_segment_distances(
        rows, [row.asDict() for row in stats_df.collect()]
    )
    assert within_ss <= total_ss / 2
    written_df = (
        warehouse.table("language_segments")
        .groupBy("segment", "size")
        .sum("mean_share")
    )
    assert_same_rows(
        written_df,
        [
            (*segment_size, 1.0)
            for segment_size in Counter(row.segment for row in rows).items()
        ],
    )


def test_rare_languages_get_separate_segments(spark, tmp_path):
    common = [
        (f"u{n}", f"common{language}", "1") for n in range(2) for language in range(130)
    ]
    rare = [(f"only{n}", f"rare{n}", "1") for n in range(40)]
    stats_df = create_df(spark, "language_stats", common + rare)
    warehouse = Warehouse(spark, str(tmp_path))
    assert (
        segments.language_segments(stats_df, warehouse, 60)
        .select("segment")
        .distinct()
        .count()
        == 41
    )
