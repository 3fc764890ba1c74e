"""Tests for the generic operators against brute-force results, with and without hot keys."""

import itertools
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, md5, spark_partition_id, when

from tallyworks.operators.components import connected_components
from tallyworks.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    lookup_join,
)
from tallyworks.operators.matching import find_top_k_matches
from tallyworks.operators.neighbours import find_nearest_neighbours
from tallyworks.operators.ordered import (
    HOT_GROUP_SETTING,
    RunningAggregate,
    collect_in_order,
    number_rows,
    split_hot_groups,
    with_preceding,
)
from tallyworks.operators.ranking import greatest_per_key, top_k_per_group
from tallyworks.operators.spectral import embed_items
from tests.support import (
    NO_BROADCAST_SETTINGS,
    LOW_SKEW_THRESHOLD_SETTINGS,
    get_executed_plan,
    create_df,
    collect_sorted_rows,
    settings,
)

# One hot group, one hot null group, and many small ones.
GROUP_SIZES = {"hot": 300, None: 60, **{f"small{size}": size for size in range(1, 9)}}
GROUPED_ROWS = [
    (key, step, step * 7 % 11)
    for key, size in GROUP_SIZES.items()
    for step in range(size)
]


@pytest.fixture
def grouped(spark):
    with settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        shuffled = Random(0).sample(GROUPED_ROWS, len(GROUPED_ROWS))
        yield create_df(spark, "key string, step int, amount int", shuffled)


def test_split_hot_groups_preserves_all_rows(grouped):
    regular_df, hot_df = split_hot_groups(grouped, ["key"])
    assert {row.key for row in hot_df.collect()} == {"hot", None}
    assert collect_sorted_rows(regular_df.union(hot_df)) == collect_sorted_rows(grouped)


def test_running_aggregates_span_hot_group_partitions(grouped):
    amount = col("amount")
    result_df = with_preceding(
        grouped,
        ["key"],
        [desc("step")],
        total=RunningAggregate(F.sum, amount),
        least=RunningAggregate(F.min, amount),
    )
    expected = set()
    for key, step, row_amount in GROUPED_ROWS:
        preceding = [
            value
            for other_key, other_step, value in GROUPED_ROWS
            if other_key == key and other_step > step
        ]
        total = sum(preceding) if preceding else None
        expected.add((key, step, row_amount, total, min(preceding, default=None)))
    actual = collect_sorted_rows(result_df)
    assert len(actual) == len(GROUPED_ROWS)
    assert set(actual) == expected


def test_hot_group_is_processed_by_multiple_tasks(grouped):
    numbered_df = number_rows(grouped, ["key"], ["step"], "number").filter(
        "key = 'hot'"
    )
    rows = numbered_df.select(spark_partition_id(), "number").collect()
    assert len({partition_id for partition_id, _ in rows}) > 2


def test_global_row_numbering_avoids_single_partition(grouped):
    numbered_df = number_rows(grouped.filter("key = 'hot'"), [], ["step"], "number")
    assert "SinglePartition" not in get_executed_plan(numbered_df)
    assert collect_sorted_rows(numbered_df.select("step", "number")) == [
        (step, step + 1) for step in range(300)
    ]


def test_collect_in_order_returns_complete_sorted_lists(grouped):
    lists_df = collect_in_order(grouped, ["key"], ["step"], "steps").select(
        "key", "steps.step"
    )
    assert dict(collect_sorted_rows(lists_df)) == {
        key: tuple(range(size)) for key, size in GROUP_SIZES.items()
    }


def test_hot_group_pages_are_contiguous(grouped):
    paged_df = collect_in_order(grouped, ["key"], ["step"], "steps", paged=True)
    pages = [
        steps
        for (steps,) in collect_sorted_rows(
            paged_df.filter("key = 'hot'").select("steps.step")
        )
    ]
    assert len(pages) > 2
    assert list(itertools.chain(*pages)) == list(range(300))


@pytest.mark.parametrize("group_limit", ["1000", "2"])
def test_top_k_per_group(spark, grouped, group_limit):
    with settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": group_limit}
    ):
        top_k_df = top_k_per_group(grouped, ["key"], ["step"], 3)
        assert dict(top_k_df.dtypes)["place"] == "int"
        assert set(collect_sorted_rows(top_k_df)) == {
            (*row, row[1] + 1) for row in GROUPED_ROWS if row[1] < 3
        }


def test_top_k_applies_partial_limit_before_shuffle(grouped):
    assert ", 3, Partial" in get_executed_plan(
        top_k_per_group(grouped, ["key"], ["step"], 3)
    )


def test_greatest_per_key_treats_nulls_as_lowest(spark):
    df = create_df(
        spark, "key int, a int, b string", [(1, None, "z"), (1, 0, None), (1, 0, "")]
    )
    assert collect_sorted_rows(greatest_per_key(df, ["key"], ["a", "b"])) == [
        (1, 0, "")
    ]


def test_lookup_join_allows_aqe_skew_handling(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(60_000, numPartitions=8).select(
        key, md5(F.hex("id")).alias("payload")
    )
    key_counts = df.groupBy("key").count()
    skew_join_settings = {
        **NO_BROADCAST_SETTINGS,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_settings):
        assert "skew=true" not in get_executed_plan(df.join(key_counts, "key"))
        assert "skew=true" in get_executed_plan(lookup_join(df, key_counts, "key"))


def test_broadcast_if_small_respects_row_and_byte_limits(spark):
    df = spark.range(10)
    with settings(spark, NO_BROADCAST_SETTINGS):
        small_join = df.join(broadcast_if_small(df, MAX_BROADCAST_ROWS), "id")
        large_join = df.join(broadcast_if_small(df, MAX_BROADCAST_ROWS + 1), "id")
        assert "BroadcastHashJoin" in get_executed_plan(small_join)
        assert "BroadcastHashJoin" not in get_executed_plan(large_join)
        wide_join = df.join(broadcast_if_small(df, 10, row_bytes=1e9), "id")
        assert "BroadcastHashJoin" not in get_executed_plan(wide_join)


def test_split_hot_groups_handles_many_hot_keys(spark):
    df = spark.range(36_003).selectExpr("IF(id < 36000, id % 12000, id) AS key")
    with settings(spark, {HOT_GROUP_SETTING: 3}):
        regular_df, hot_df = split_hot_groups(df, ["key"])
    assert (regular_df.count(), hot_df.count()) == (3, 36_000)


def test_approximate_nearest_neighbours_have_high_recall(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 12))[rng.integers(0, 20, 3_000)]
    points += 0.5 * rng.normal(size=points.shape)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    queries = create_df(
        spark, "seeker int, vector array<double>", list(enumerate(points))
    )
    candidates = queries.toDF("candidate", "vector")
    self_pairs = queries.selectExpr("seeker", "seeker AS candidate")
    exact = {
        row[:2]
        for row in find_top_k_matches(queries, candidates, self_pairs, 5).collect()
    }
    approximate = {
        row[:2] for row in find_nearest_neighbours(queries, candidates, 5, 50).collect()
    }
    assert len(approximate & exact) >= 0.95 * len(exact)


@pytest.mark.parametrize("edges_per_task", [10, 100_000])
def test_connected_components_handles_long_chains_stars_and_cycles(
    spark, edges_per_task
):
    chain = [(node, node + 1) for node in range(500)]
    star = [(1000, node) for node in range(1001, 1200)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-1, -3)]
    edges = create_df(spark, "a int, b int", [*chain, *star, *cycle, (7000, 7000)])
    with settings(spark, {HOT_GROUP_SETTING: edges_per_task}):
        components = (
            connected_components(edges).groupBy("component").agg(collect_list("node"))
        )
    actual = sorted(sorted(nodes) for _, nodes in components.collect())
    assert actual == [[-3, -2, -1], list(range(501)), list(range(1000, 1200))]


@pytest.mark.parametrize("candidates_per_block", [3, 1000])
def test_top_k_matches_are_exact_for_any_block_size(spark, candidates_per_block):
    rng = np.random.default_rng(0)
    query_vectors = rng.normal(size=(40, 4))
    candidate_vectors = rng.normal(size=(25, 4))
    excluded = [
        (query, candidate) for query in range(40) for candidate in range(query % 26)
    ]
    matches = find_top_k_matches(
        create_df(
            spark, "seeker int, vector array<double>", list(enumerate(query_vectors))
        ),
        create_df(
            spark,
            "candidate int, vector array<double>",
            list(enumerate(candidate_vectors)),
        ),
        create_df(spark, "seeker int, candidate int", excluded),
        3,
        candidates_per_block,
    )
    expected = []
    for query, scores in enumerate(query_vectors @ candidate_vectors.T):
        eligible = [
            candidate
            for candidate in np.argsort(-scores)
            if (query, candidate) not in excluded
        ]
        expected += [
            (query, rank, candidate)
            for rank, candidate in enumerate(eligible[:3], start=1)
        ]
    assert (
        collect_sorted_rows(matches.select("seeker", "place", "candidate")) == expected
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_embedding_has_one_dimension_per_community(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(
        "tallyworks.operators.joins.MAX_BROADCAST_ROWS", max_broadcast_rows
    )
    edges = [
        (owner, item, 1.0) for owner in range(60) for item in range(owner % 3, 30, 3)
    ]
    embedding = embed_items(
        create_df(spark, "owner int, item int, weight double", edges), 6
    )
    vectors = np.array(
        [
            vector
            for _, vector in collect_sorted_rows(
                embedding.items.select("item", "vector")
            )
        ]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    same_community = np.equal.outer(np.arange(30) % 3, np.arange(30) % 3)
    assert len(embedding.strengths) == 3
    np.testing.assert_allclose(unit_vectors @ unit_vectors.T, same_community, atol=1e-6)
