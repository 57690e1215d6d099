"""Segment users by their language mix with k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    from_json,
    greatest,
    lit,
    min_by,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from solvelake.functions.text import whole_number
from solvelake.operators.joins import lookup
from solvelake.operators.ranking import with_row_number
from solvelake.runtime import checkpoint, stage
from solvelake.sources.warehouse import Warehouse

NUM_SEGMENTS = 8
_SEED = 7


def language_mixes(language_stats: DataFrame) -> DataFrame:
    """Return the `share` of solved problems and the user's `main_language` per user and language with a positive count."""
    counts = (
        language_stats.select(
            "username", "languagename", whole_number("problemssolved").alias("solved")
        )
        .dropna()
        .filter(col("solved") > 0)
        .groupBy("username", "languagename")
        .agg(F.max("solved").alias("solved"))
    )
    user_totals = counts.groupBy("username").agg(
        F.sum("solved").alias("total"),
        min_by("languagename", struct(-col("solved"), "languagename")).alias(
            "main_language"
        ),
    )
    share = (col("solved") / col("total")).alias("share")
    return lookup(counts, user_totals, ["username"]).select(
        "username", "main_language", "languagename", share
    )


def language_segments(
    language_stats: DataFrame, warehouse: Warehouse, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each user's main language, segment and squared distance from the segment's centroid.

    Overwrites the `language_segments` table with each segment's `size` and `mean_share` per language.
    Centroids and distances are computed exactly over all languages.
    """
    mixes = stage(language_mixes(language_stats), "language-mixes")
    members = stage(
        lookup(mixes, _assign_segments(mixes, num_segments), ["username"]),
        "segment-members",
    )

    is_main_language = col("languagename") == col("main_language")
    segment_sizes = members.groupBy("segment").agg(
        count_if(is_main_language).alias("size")
    )
    centroids = (
        members.groupBy("segment", "languagename")
        .agg(F.sum("share").alias("shares"))
        .join(segment_sizes, "segment")
    )
    centroids = warehouse.replace(
        "language_segments",
        centroids.select(
            "segment",
            "size",
            "languagename",
            (col("shares") / col("size")).alias("mean_share"),
        ),
    )

    # |x - m|^2 = |m|^2 + the sum of x * (x - 2m) over the user's own languages.
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(col("mean_share") ** 2).alias("norm")
    )
    users = (
        lookup(members, centroids, ["segment", "languagename"])
        .groupBy("username", "main_language", "segment")
        .agg(
            F.sum(col("share") * (col("share") - 2 * col("mean_share"))).alias("offset")
        )
    )
    distance = greatest(col("norm") + col("offset"), lit(0.0))
    return lookup(users, squared_norms, ["segment"]).select(
        "username", "main_language", "segment", distance.alias("distance")
    )


def _assign_segments(mixes: DataFrame, num_segments: int) -> DataFrame:
    """Assign each `username` to the `segment` with the nearest centroid, using one feature dimension per language."""
    languages = with_row_number(
        mixes.select("languagename").distinct(), ["languagename"]
    )
    dimensions = languages.count()
    if not dimensions:
        return mixes.select("username", lit(0).alias("segment"))
    entry = struct((col("position") - 1).alias("index"), "share")
    users = lookup(mixes, stage(languages, "languages"), ["languagename"]).groupBy(
        "username"
    )
    users = users.agg(sort_array(collect_list(entry)).alias("entries"))
    features = _sparse_vector(
        dimensions, col("entries.index"), col("entries.share")
    ).alias("features")
    vectors = checkpoint(
        users.select("username", features).sortWithinPartitions("username")
    )
    # The block solver fails when there are fewer distinct mixes than segments.
    model = KMeans(
        k=num_segments, seed=_SEED, tol=1e-2, solver="row", predictionCol="segment"
    ).fit(vectors)
    return model.transform(vectors).select("username", "segment")


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector via a JSON round trip, which stays in the JVM. Spark has no built-in function for this."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(column.alias(name) for name, column in fields.items()))
    return from_json(
        to_json(struct(vector.alias("vector"))), StructType().add("vector", VectorUDT())
    )["vector"]
