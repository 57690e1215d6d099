"""Recommend problems with item-based collaborative filtering.

Each problem's nearest neighbours are found by the cosine similarity of their solver sets. A user's
score for a problem sums its similarity to each solved problem that has it as a neighbour, plus a small
popularity term. Every unsolved problem in the catalogue has a score, and the top N is exact: among
problems that aren't a neighbour of any solved one, only the most popular unsolved ones can qualify.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    desc_nulls_last,
    explode,
    inline,
    lit,
    sequence,
    sqrt,
    struct,
)

from solvelake.analytics.activity import solves, join_problems
from solvelake.models.evaluation import DEFAULT_CUTOFF, Evaluation, report
from solvelake.operators.joins import lookup
from solvelake.operators.overlap import count_cooccurrences
from solvelake.operators.ranking import top_n_per_group, with_row_number
from solvelake.runtime import run_concurrently, stage
from solvelake.sources.warehouse import Warehouse


def recommend_problems(
    submissions: DataFrame,
    problems: DataFrame,
    folder: str,
    cutoff: str = DEFAULT_CUTOFF,
    limit: int = 10,
    neighbours: int = 20,
    shrinkage: float = 50,
    popularity_weight: float = 1e-3,
) -> Evaluation:
    """Write the `recommendations` table under `folder`: `limit` unsolved problems per user with at least one solve.

    Only submissions before `cutoff` are used for training. A hit is a recommended problem that the
    user solves later; the baseline recommends the most popular unsolved problems.

    Each problem contributes to the scores of its `neighbours` most similar problems. `shrinkage` is
    added to both solver counts in the cosine denominator, so that two rare problems don't look
    similar by chance. The popularity term is `popularity_weight` divided by the popularity rank.
    """
    spark = submissions.sparkSession
    is_before_cutoff = col("submitted_at") < lit(cutoff).cast("timestamp_ntz")
    solved_df = stage(
        join_problems(solves(submissions.filter(is_before_cutoff)), problems),
        "past-solves",
    )
    solver_counts = problems.select("question_id").join(
        solved_df.groupBy("question_id").count(), "question_id", "left"
    )
    popularity_df, neighbours_df = run_concurrently(
        spark,
        lambda: stage(
            with_row_number(
                solver_counts, [desc_nulls_last("count"), "question_id"]
            ).drop("count"),
            "popularity",
        ),
        lambda: stage(
            _compute_item_neighbours(solved_df, neighbours, shrinkage), "problem-votes"
        ),
    )
    popularity_df = popularity_df.withColumnRenamed("position", "chart_place")
    popular_unsolved_df = stage(
        _most_popular_unsolved(solved_df, popularity_df, limit), "popular-unsolved"
    )

    # Repartition by user before exploding the neighbour lists, so the aggregation needs no further shuffle.
    solved_exclusion = array(struct("question_id", lit(float("-inf")).alias("vote")))
    candidate_lists = (
        lookup(solved_df, neighbours_df, ["question_id"])
        .select(
            "username",
            concat(solved_exclusion, coalesce("votes", array())).alias("votes"),
        )
        .union(
            popular_unsolved_df.select(
                "username", array(struct("question_id", lit(0.0).alias("vote")))
            )
        )
        .repartition("username")
    )
    candidates_df = candidate_lists.select("username", inline("votes"))
    similarity_sums = candidates_df.groupBy("username", "question_id").agg(
        F.sum("vote").alias("votes")
    )
    scored_df = join_problems(
        similarity_sums.filter(col("votes") >= 0), popularity_df, "chart_place"
    ).withColumn("score", col("votes") + popularity_weight / col("chart_place"))
    top_n_df = top_n_per_group(
        scored_df, ["username"], [desc("score"), "question_id"], limit
    )
    output_df = top_n_df.select("username", "position", "question_id", "score")
    recommendations = Warehouse(spark, folder).replace("recommendations", output_df)

    test_solves = solves(submissions.filter(~is_before_cutoff))

    def count_hits(recommended_df: DataFrame) -> Column:
        return (
            recommended_df.join(test_solves, ["username", "question_id"])
            .agg(count("*"))
            .scalar()
        )

    return report(
        recommendations,
        "hits",
        spark.range(1).select(
            count_hits(recommendations), count_hits(popular_unsolved_df)
        ),
        folder,
    )


def _compute_item_neighbours(
    solved_df: DataFrame, neighbours: int, shrinkage: float
) -> DataFrame:
    """Return one row per problem, with `votes` listing its nearest neighbours and their similarities."""
    cooccurrences = count_cooccurrences(
        solved_df, "username", "question_id", at_least=2
    )
    cosine = (
        col("shared")
        / sqrt(col("members") + shrinkage)
        / sqrt(col("other_members") + shrinkage)
    )
    nearest_df = top_n_per_group(
        cooccurrences.withColumn("vote", cosine),
        ["item"],
        [desc("vote"), "other"],
        neighbours,
    )
    return nearest_df.groupBy(col("item").alias("question_id")).agg(
        collect_list(struct(col("other").alias("question_id"), "vote")).alias("votes")
    )


def _most_popular_unsolved(
    solved_df: DataFrame, popularity_df: DataFrame, limit: int
) -> DataFrame:
    """Return each user's `limit` most popular unsolved problems. With n solves, they rank in the top n + `limit`."""
    ranked_solves = join_problems(solved_df, popularity_df, "chart_place")
    solved_ranks_df = ranked_solves.groupBy("username").agg(
        collect_list("chart_place").alias("taken")
    )
    unsolved_ranks = array_except(
        sequence(lit(1), array_size("taken").cast("bigint") + limit), "taken"
    )
    top_ranks_df = solved_ranks_df.select(
        "username", explode(F.slice(unsolved_ranks, 1, limit)).alias("chart_place")
    )
    return lookup(top_ranks_df, popularity_df, ["chart_place"], "inner").select(
        "username", "question_id"
    )
