"""Test the generic operators against brute-force results on random input with a skewed key."""

from fractions import Fraction
from itertools import combinations, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from railtally.operators.frames import create_literal_df
from railtally.operators.graph import (
    connected_components,
    page_rank,
    shortest_paths,
    with_roots,
)
from railtally.operators.joins import (
    broadcast_if_small,
    join_in_blocks,
    join_asof_forward,
    join_skew_aware,
)
from railtally.operators.similarity import find_similar_sets
from tests.compare import assert_rows, get_physical_plan


@pytest.fixture
def table(spark):
    def create_df(rows, schema):
        column_names = [column.split()[0] for column in schema.split(",")]
        return create_literal_df(
            spark, [dict(zip(column_names, row)) for row in rows], schema
        )

    return create_df


@pytest.fixture
def random():
    return Random(5)


@pytest.mark.parametrize("patience", [0, 45, 200])
def test_forward_asof_join_returns_earliest_match_within_tolerance(
    table, random, patience
):
    right_rows = [
        (random.choice("aab"), random.randrange(-500, 500, 5), row_id)
        for row_id in range(40)
    ]
    left_rows = [(key, time) for key in "abc" for time in range(-750, 520)]
    expected = [
        (key, time, *min(matches))
        for key, time in left_rows
        if (
            matches := [
                (t, n)
                for k, t, n in right_rows
                if k == key and 0 <= t - time <= patience
            ]
        )
    ]
    result_df = join_asof_forward(
        table(left_rows, "key string, ready_at long"),
        table(right_rows, "key string, offered_at long, offer int"),
        "key",
        patience,
    )
    assert_rows(result_df, expected)


def test_block_join_keeps_all_matches_and_spreads_key_across_partitions(table):
    left_df = table([("a", n) for n in range(50)] + [("b", 0)], "key string, left int")
    right_df = table([("a", 1), ("a", 2), ("c", 3)], "key string, right int")
    joined_df = join_in_blocks(left_df, right_df, ["key"], "left", block_rows=4)
    assert_rows(joined_df, [("a", n, m) for n in range(50) for m in (1, 2)])
    assert joined_df.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_when_joining_rows_to_their_aggregate(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(0, 30_000, 1, 4).selectExpr(
        "nullif(if(id % 3 = 0, 0, id), 1) AS key", "id"
    )
    agg_df = df.groupBy("key").agg(F.max("id").alias("top")).filter("top >= 0")
    totals_df = join_skew_aware(df, agg_df, ["key"], how).selectExpr(
        "count(key)", "sum(hash(*))"
    )
    assert totals_df.collect()[0][0] == 29_999
    assert "skew=true" in get_physical_plan(totals_df)


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_broadcasts_only_within_row_limit(spark, limit, join):
    assert join in get_physical_plan(
        spark.range(100).join(broadcast_if_small(spark.range(10), limit), "id")
    )


def test_find_similar_sets_returns_exactly_the_pairs_meeting_jaccard_threshold(
    table, random
):
    sets = {
        tuple(sorted({0, *random.sample(range(1, 13), random.randrange(2, 12))}))
        for _ in range(150)
    }
    expected = [
        (list(a), list(b), len({*a} & {*b}), len({*a} & {*b}) / len({*a, *b}))
        for a, b in combinations(sorted(sets), 2)
        if Fraction(len({*a} & {*b}), len({*a, *b})) >= Fraction(3, 4)
    ]
    assert_rows(
        find_similar_sets(
            table([(s,) for s in sets] * 2, "items array<int>"), Fraction(3, 4)
        ),
        expected,
    )


def test_long_chain_forms_one_connected_component(table):
    edges_df = table(
        [(n + 1, n) for n in range(299) if n != 99], "source int, target int"
    )
    result_df = connected_components(
        table([(n,) for n in range(301)], "node int"), edges_df
    )
    expected = [(n, 0, 100) if n < 100 else (n, 100, 200) for n in range(300)]
    assert_rows(result_df, [*expected, (300, 300, 1)])


def test_shortest_paths_minimize_weight_then_hop_count(table):
    chain = [(n, n + 1, 2) for n in range(10)]
    edges_df = table(
        [*chain, (0, 4, 8), (0, 10, 21), (11, 0, 1)],
        "source int, target int, weight int",
    )
    result_df = shortest_paths(
        table([(0,), (12,)], "origin int"), edges_df, steps_at_once=3
    )
    expected = [(0, n, 2 * n, n if n < 4 else n - 3) for n in range(11)]
    assert_rows(result_df, [*expected, (12, 12, 0, 0)])


def test_page_rank_redistributes_dangling_node_scores(table):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 1, 2), (2, 3, 5)]
    out_weight = [
        sum(w for source, _, w in edges if source == node) for node in range(4)
    ]
    scores = [0.25] * 4
    for _ in range(7):
        scores = [
            0.15 / 4
            + 0.85
            * (
                scores[3] / 4
                + sum(scores[s] * w / out_weight[s] for s, t, w in edges if t == node)
            )
            for node in range(4)
        ]
    result_df = page_rank(
        table(edges, "source int, target int, weight int"), iterations=7, damping=0.85
    )
    assert_rows(result_df, list(enumerate(scores)))


def test_with_roots_resolves_roots_and_depths_in_deep_forest(table, random):
    forest, expected = [], []
    for node in range(200):
        if node in (0, 150, 199):
            forest.append((node, None, None))
            expected.append((node, node, 0))
        else:
            parent = max(0, node - random.choice([1, 1, 3]))
            steps = random.randrange(1, 4)
            forest.append((node, parent, steps))
            expected.append((node, expected[parent][1], expected[parent][2] + steps))
    result_df = with_roots(table(forest, "node int, parent int, steps int"))
    assert_rows(result_df.select("node", "root", "depth"), expected)
