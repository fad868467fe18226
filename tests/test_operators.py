"""Compare operators with brute-force results on skewed inputs where one key holds at least a third of the rows."""

from collections import Counter
from itertools import combinations, product
from math import ceil
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelwright.operators.as_of import as_of_join
from reelwright.operators.bipartite import bipartite
from reelwright.operators.components import connected_components
from reelwright.operators.latest import deduplicate_by_key, latest_per_key
from reelwright.operators.overlap import shared_groups, similar_sets
from reelwright.operators.quantiles import exact_quantiles
from reelwright.operators.ranking import rank_all, stable_sample, top_per_group
from reelwright.operators.running import (
    SortedSlices,
    group_sum,
    max_preceding,
    sum_preceding,
    cumulative_sum,
)
from reelwright.operators.skew import TASK_ROWS_SETTING, block_join, splittable_join
from reelwright.workspace import Staged
from tests.brute_force import components_of
from tests.support import executed_plan, settings, table, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    rng = Random(3)
    rows = [
        (rng.choice([0, 0, None, rng.randrange(40)]), n, rng.choice([None, *range(9)]))
        for n in range(600)
    ]
    return table(spark, rows, "key long, id long, value long")


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in collect_sorted_tuples(df.select(F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_latest_per_key_keeps_whole_row_and_handles_null_sort_keys(spark):
    df = table(
        spark,
        [(1, 1, "old"), (1, 2, None), (2, None, "a"), (2, None, "b")],
        "key int, at int, text string",
    )
    assert collect_sorted_tuples(latest_per_key(df, ["key"], ["at"])) == [
        (1, 2, None),
        (2, None, "b"),
    ]


def test_deduplicate_by_key_removes_duplicates(skewed):
    assert collect_sorted_tuples(
        deduplicate_by_key(skewed.union(skewed), ["id"])
    ) == collect_sorted_tuples(skewed)


@pytest.mark.parametrize("group", [[], ["key"]])
def test_running_aggregates_match_window_functions_and_split_hot_key(skewed, group):
    slices = SortedSlices.of(skewed, [F.desc("id")], group)
    running = slices.with_running(
        a=cumulative_sum("value"),
        b=sum_preceding("value"),
        c=group_sum("value"),
        d=max_preceding("value"),
    )
    window = Window.partitionBy(*group).orderBy(F.desc("id"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    sum_cols = [
        F.sum("value").over(window_spec)
        for window_spec in (window, preceding_window, Window.partitionBy(*group))
    ]
    assert collect_sorted_tuples(running.rows) == collect_sorted_tuples(
        skewed.select("*", *sum_cols, F.max("value").over(preceding_window))
    )
    assert largest_task_share(running.rows.filter("a IS NULL OR a >= 0")) < 0.2


def test_rank_all_numbers_every_row(skewed):
    ranked_df, row_count = rank_all(skewed, [F.desc("id")])
    assert row_count == 600
    assert collect_sorted_tuples(ranked_df, "position", "id") == [
        (i + 1, 599 - i) for i in range(600)
    ]


@pytest.mark.parametrize("limit", [3, 1000])
def test_top_per_group_handles_small_and_large_limits(skewed, limit):
    position = F.row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    expected_df = skewed.withColumn("position", position).filter(
        F.col("position") <= limit
    )
    assert collect_sorted_tuples(
        top_per_group(skewed, ["key"], ["value", "id"], limit)
    ) == collect_sorted_tuples(expected_df)


def test_stable_sample_is_uniform_and_independent_of_row_order(spark):
    df = spark.range(100_000)
    sample = collect_sorted_tuples(stable_sample(df, "id", 10_000))
    with settings(spark, {TASK_ROWS_SETTING: "1000000"}):
        assert sample == collect_sorted_tuples(
            stable_sample(df.repartition(5), "id", 10_000)
        )
    assert len(set(sample)) == 10_000
    assert (
        max(abs(value / 100_000 - i / 10_000) for i, (value,) in enumerate(sample))
        < 0.02
    )


def test_exact_quantiles_use_nearest_rank(skewed):
    non_null_rows = [
        (key, value)
        for key, value in collect_sorted_tuples(skewed, "key", "value")
        if value is not None
    ]
    values_by_key = {
        key: [value for row_key, value in non_null_rows if row_key == key]
        for key, _ in non_null_rows
    }
    expected = [
        (key, *(values[ceil(len(values) * p / 100) - 1] for p in (50, 95)))
        for key, values in values_by_key.items()
    ]
    assert (
        collect_sorted_tuples(
            exact_quantiles(skewed, ["key"], "value", {"median": 50, "high": 95})
        )
        == expected
    )


def test_as_of_join_matches_latest_row_at_or_before_timestamp(skewed):
    left_df = skewed.filter("id < 300").selectExpr(
        "key", "id AS request", "id % 10 AS asked"
    )
    right_df = skewed.filter("id >= 300").selectExpr(
        "key", "value AS stored", "id AS record"
    )
    candidates = [row for row in collect_sorted_tuples(right_df) if None not in row]
    expected = [
        (
            key,
            request_id,
            requested_at,
            *max(
                (
                    (stored_at, record_id)
                    for k, stored_at, record_id in candidates
                    if k == key and stored_at <= requested_at
                ),
                default=(None, None),
            ),
        )
        for key, request_id, requested_at in collect_sorted_tuples(left_df)
    ]
    assert (
        collect_sorted_tuples(as_of_join(left_df, right_df, "key", "asked", "stored"))
        == expected
    )


def test_splittable_join_with_aggregate_triggers_aqe_skew_join(spark):
    df = spark.range(0, 40_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in executed_plan(
            splittable_join(df, df.groupBy("key").count(), ["key"])
        )


def test_block_join_distributes_hot_key_across_partitions(skewed):
    left_df = skewed.select("key", "id")
    right_df = skewed.filter("id < 100").selectExpr("key", "id AS other")
    joined_df = block_join(left_df, right_df, "key", spread_by="id", block_rows=5)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )
    assert largest_task_share(joined_df) < 0.3


def test_high_degree_node_sends_one_message_per_neighbor(skewed):
    edges = Staged(skewed.select("key", "id").dropna())
    with bipartite(edges, ["key"], ["id"]) as (key_adjacency, _):
        assert key_adjacency.lists.filter("key = 0").count() > 5
        messages = collect_sorted_tuples(
            key_adjacency.send(
                edges.rows.selectExpr("key", "key + 1 AS message").distinct()
            ),
            "id",
            "message",
        )
    assert messages == collect_sorted_tuples(edges.rows.selectExpr("id", "key + 1"))


def make_test_graphs() -> dict[str, list[tuple[int, int]]]:
    rng = Random(5)
    return {
        "long path": [(n, n + 1) for n in range(3000)],
        "star, loops and extreme ids": [
            *((0, n) for n in range(-200, 200)),
            (900, 900),
            (2**63 - 1, -(2**63)),
        ],
        "sparse": [(rng.randrange(700), rng.randrange(700)) for _ in range(450)],
        "empty": [],
    }


@pytest.mark.parametrize("edges", make_test_graphs().values(), ids=make_test_graphs())
def test_connected_components(spark, edges):
    components_df = connected_components(
        table(spark, edges, "a long, b long").repartition(5)
    )
    assert components_df.count() == len({node for edge in edges for node in edge})
    grouped_df = components_df.groupBy("component").agg(
        F.collect_list("node").alias("nodes")
    )
    assert {frozenset(row.nodes) for row in grouped_df.collect()} == set(
        components_of(edges).values()
    )


def make_memberships_df(spark, groups: list[set[tuple[str, int]]]):
    rows = [
        (role, member, {"size": len(group), "id": n})
        for n, group in enumerate(groups)
        for role, member in group
    ]
    return table(
        spark, rows, "role string, member long, group struct<size long, id long>"
    )


@pytest.mark.parametrize(("roles", "min_shared"), [("xx", 2), ("xx", 4), ("xy", 3)])
def test_shared_groups_returns_all_groups_for_pairs_meeting_threshold(
    spark, roles, min_shared
):
    rng = Random(min_shared)
    groups = [
        {("x", 0), *rng.sample(list(product("xy", range(25))), rng.randint(1, 20))}
        for _ in range(60)
    ]
    expected = Counter(
        (a, b)
        for group in groups
        for (role_a, a), (role_b, b) in product(group, group)
        if role_a + role_b == roles and (a < b if role_a == role_b else a != b)
    )
    actual = Counter(
        collect_sorted_tuples(
            shared_groups(make_memberships_df(spark, groups), tuple(roles), min_shared),
            "a",
            "b",
        )
    )
    assert {pair: n for pair, n in actual.items() if n >= min_shared} == {
        pair: n for pair, n in expected.items() if n >= min_shared
    }


def test_large_group_generates_no_extra_candidate_pairs(spark):
    large_group = {("x", member) for member in range(2000)}
    pair_groups = [{("x", member), ("x", member + 1)} for member in range(0, 2000, 2)]
    assert shared_groups(
        make_memberships_df(spark, [large_group, *pair_groups]), ("x", "x"), 2
    ).count() == 2 * len(pair_groups)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_sets_matches_brute_force_jaccard(spark, threshold):
    rng = Random(8)
    sets = (
        [{0, *rng.sample(range(14), rng.randint(1, 7))} for _ in range(150)]
        + [{0, 1, 2}] * 50
        + [{99}]
    )
    expected = {
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if len(x & y) / len(x | y) >= threshold
    }
    sets_df = table(
        spark,
        [(n, rng.sample(list(items), len(items))) for n, items in enumerate(sets)],
        "id long, items array<long>",
    )
    assert collect_sorted_tuples(similar_sets(sets_df, threshold)) == sorted(expected)
