"""Compare the distributed operators with plain Python implementations on skewed data with one hot key."""

from collections import Counter, defaultdict
from itertools import groupby, permutations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, spark_partition_id, when

from solvelake.operators.graphs import connected_components, resolve_roots
from solvelake.operators.joins import lookup
from solvelake.operators.overlap import count_cooccurrences
from solvelake.operators.ranking import top_n_per_group, with_row_number, with_rank
from solvelake.operators.timelines import as_of_join, get_latest_runs
from tests.support import assert_same_rows, at, get_executed_plan, create_df

pytestmark = pytest.mark.usefixtures("many_partitions")

SKEWED_KEYS = ["hot"] * 5 + ["a", "b", "c"]


@pytest.fixture
def rng() -> Random:
    return Random(3)


@pytest.fixture
def scores(rng) -> list[tuple]:
    return [
        (rng.choice([*SKEWED_KEYS, None]), rng.choice([None, 1, 1, 1, 2, 3]), n)
        for n in range(400)
    ]


def best_first(row: tuple) -> tuple:
    return row[1] is None, -(row[1] or 0)


def test_row_numbers_are_consecutive_across_partitions(spark, scores):
    df = create_df(spark, "key string, score int, n int", scores)
    sorted_rows = sorted(scores, key=best_first)
    order = [desc_nulls_last("score"), "n"]
    assert_same_rows(
        with_row_number(df, order),
        [(*row, n) for n, row in enumerate(sorted_rows, start=1)],
    )

    groups = [
        [row for row in sorted_rows if row[0] == key] for key in {*SKEWED_KEYS, None}
    ]
    expected = [
        (*row, n, len(group))
        for group in groups
        for n, row in enumerate(group, start=1)
    ]
    assert_same_rows(with_row_number(df, order, ["key"], size="size"), expected)


def test_ties_share_a_rank_across_partitions(spark, scores):
    df = create_df(spark, "key string, score int, n int", scores)
    expected = [
        (
            *row,
            1
            + sum(
                other[0] == row[0] and best_first(other) < best_first(row)
                for other in scores
            ),
        )
        for row in scores
    ]
    assert_same_rows(
        with_rank(df, [desc_nulls_last("score")], ["score"], "n", ["key"]), expected
    )


def test_row_number_spreads_hot_key_across_partitions(spark):
    df = spark.range(4000).withColumn(
        "key", when(col("id") < 3000, 0).otherwise(col("id"))
    )
    partition_sizes_df = (
        with_row_number(df, ["id"], ["key"])
        .groupBy(spark_partition_id())
        .agg(F.count("position"))
    )
    assert max(count for _, count in partition_sizes_df.collect()) < 2000


def test_top_n_per_group_is_consistent_above_window_group_limit_threshold(
    spark, scores, configure
):
    df = create_df(spark, "key string, score int, n int", scores)
    order = [desc_nulls_last("score"), "n"]
    below_threshold_df = top_n_per_group(df, ["key"], order, 7)
    assert "WindowGroupLimit" in get_executed_plan(below_threshold_df)
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "3"})
    assert_same_rows(
        top_n_per_group(df, ["key"], order, 7), below_threshold_df.collect()
    )


def test_lookup_allows_skew_join_after_aggregation(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 40_000, 1, 8).withColumn(
        "key", when(col("id") % 10 > 0, 0).otherwise(col("id"))
    )
    joined_df = lookup(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(joined_df)


def test_lookup_is_null_safe_only_when_enabled(spark):
    df = create_df(spark, "key int", [(1,), (None,)])
    lookup_df = create_df(spark, "key int, value int", [(1, 5), (None, 6)])
    assert_same_rows(lookup(df, lookup_df, ["key"]), [(1, 5), (None, None)])
    assert_same_rows(
        lookup(df, lookup_df, ["key"], match_nulls=True), [(1, 5), (None, 6)]
    )


def test_latest_runs_collapse_consecutive_duplicates_across_days(spark, rng):
    events = [
        (
            rng.choice(SKEWED_KEYS),
            rng.choice("xxxy"),
            at(rng.randrange(3), rng.randrange(12)),
            n,
        )
        for n in range(200)
    ]
    expected = []
    for key in set(SKEWED_KEYS):
        newest_first = sorted(
            (event for event in events if event[0] == key),
            key=lambda event: event[2:],
            reverse=True,
        )
        latest_per_run = [
            next(run) for _, run in groupby(newest_first, key=lambda event: event[1])
        ]
        expected += [(*event, n) for n, event in enumerate(latest_per_run[:4], start=1)]
    df = create_df(spark, "key string, value string, time timestamp_ntz, n int", events)
    assert_same_rows(get_latest_runs(df, "key", "value", "time", "n", 4), expected)


def test_as_of_join_uses_latest_change_at_or_before_each_event(spark, rng):
    events = [
        (rng.choice(SKEWED_KEYS), at(rng.randrange(3), 20 * rng.randrange(12)))
        for _ in range(200)
    ]
    changes = [
        (
            rng.choice(SKEWED_KEYS[:-1]),
            at(rng.randrange(3), 20 * rng.randrange(2, 7)),
            n,
            rng.randrange(50),
        )
        for n in range(25)
    ]

    def get_value_as_of(key, time):
        return max(
            (
                change[1:]
                for change in changes
                if change[0] == key and change[1] <= time
            ),
            default=[None],
        )[-1]

    joined_df = as_of_join(
        create_df(spark, "key string, time timestamp_ntz", events),
        create_df(spark, "key string, time timestamp_ntz, n int, value int", changes),
        *("key", "time", "value", "n"),
    )
    assert_same_rows(joined_df, [(*event, get_value_as_of(*event)) for event in events])


@pytest.mark.parametrize("tile_side", [7, 4096])
def test_count_cooccurrences_is_exact_for_any_tile_size(spark, rng, tile_side):
    memberships = {(rng.randrange(40), rng.randrange(30)) for _ in range(200)} | {
        (-1, item) for item in range(30)
    }
    members_by_item = defaultdict(set)
    for member, item in memberships:
        members_by_item[item].add(member)
    pairs = [
        (a, b, len(x & y), len(x), len(y))
        for (a, x), (b, y) in permutations(members_by_item.items(), 2)
    ]
    result_df = count_cooccurrences(
        create_df(spark, "who int, what int", memberships), "who", "what", 2, tile_side
    )
    assert_same_rows(result_df, [pair for pair in pairs if pair[2] >= 2])


@pytest.mark.parametrize("links_per_task", [16, 1000])
def test_connected_components_on_chain_star_and_ring_graphs(spark, rng, links_per_task):
    nodes = rng.sample(range(-500, 500), 150)
    chain = nodes[:80]
    star = nodes[80:140]
    ring = nodes[140:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, [*ring[1:], ring[0]]),
        (999, 999),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
    ]
    assert_same_rows(
        connected_components(
            create_df(spark, "a long, b long", edges + edges[:9]), links_per_task
        ),
        expected,
    )


@pytest.mark.parametrize(("depth", "batch_size"), [(1, 1), (4, 1), (17, 3), (32, 100)])
def test_resolve_roots_excludes_cycles_and_orphans(spark, configure, depth, batch_size):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)})
    rootless = {50: 51, 51: 52, 52: 50, 53: 50, 60: 60, 70: 99, 71: 70}
    parents = {0: None, **{n: n - 1 for n in range(1, depth + 1)}, **rootless}
    roots_df = resolve_roots(
        create_df(spark, "node long, parent long", parents.items()).coalesce(1)
    )
    assert Counter(map(tuple, roots_df.collect())) == Counter(
        (n, 0, n) for n in range(depth + 1)
    )
