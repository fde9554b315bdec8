"""Tests for near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from railtally.llm.vector_duplicates import NNDescentConfig, find_near_duplicate_vectors
from tests.compare import assert_rows
from tests.llm.corpus import reference_components, random_vectors, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def sample_cluster(centre, seed, count, spread):
    return centre + spread * random_vectors(seed, count)


def make_labelled_df(spark, vectors, labels):
    return table(
        spark,
        VECTOR_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )


def brute_force_duplicates(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels == labels[:, None])
    component_ids = reference_components(
        len(vectors), np.argwhere(np.triu(adjacency, 1))
    )
    return [
        (i, int(n) - 1, component_ids[i], component_ids[i] == i)
        for i, n in enumerate(adjacency.sum(axis=1))
    ]


def test_matches_brute_force_on_pairs_full_neighbour_lists_clusters_chains_and_duplicates(
    spark,
):
    base_vectors = random_vectors(0, 300)
    angles = np.linspace(0, 3, 25)[:, None]
    vectors = np.vstack(
        [
            base_vectors,
            sample_cluster(base_vectors[:40], 1, 40, 0.17),
            sample_cluster(base_vectors[50], 2, 20, 0.05),
            sample_cluster(base_vectors[51], 3, 200, 0.13),
            sample_cluster(base_vectors[52], 4, 60, 0.001),
            sample_cluster(base_vectors[52] + 0.1 * base_vectors[53], 5, 60, 0.001),
            np.cos(angles) * base_vectors[54] + np.sin(angles) * base_vectors[55],
            np.repeat(base_vectors[51:53], 100, axis=0),
            3 * base_vectors[:5],
        ]
    )
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    df = make_labelled_df(spark, vectors, labels)
    result_df = find_near_duplicate_vectors(
        df, label="label", descent=NNDescentConfig(tile_rows=50)
    )
    assert_rows(result_df.drop("recall"), brute_force_duplicates(vectors, labels))


def test_merges_adjacent_clusters_with_full_neighbour_lists(spark):
    """Clusters form a square: nearest neighbours are intra-cluster and the farthest are diagonal."""
    axes = np.eye(random_vectors(0, 1).shape[1])
    corners = axes[0] + 0.07 * np.vstack([axes[1:3], -axes[1:3]])
    clusters = sample_cluster(np.repeat(corners, 40, axis=0), 1, 160, 0.0001)
    vectors = np.vstack([clusters, random_vectors(2, 40)])
    labels = np.zeros(200, int)
    config = NNDescentConfig(tile_rows=50, max_passes=1)
    result_df = find_near_duplicate_vectors(
        make_labelled_df(spark, vectors, labels), descent=config
    )
    assert_rows(result_df.drop("recall"), brute_force_duplicates(vectors, labels))


def test_dense_cluster_includes_transitive_matches_with_same_label(spark):
    axes = np.eye(random_vectors(0, 1).shape[1])
    angles = np.array([[0.19], [0.38], [-0.21]])
    nearby_vectors = np.cos(angles) * axes[0] + np.sin(angles) * axes[1]
    vectors = np.vstack(
        [sample_cluster(axes[0], 1, 30, 0.0001), nearby_vectors, random_vectors(2, 60)]
    )
    labels = (np.arange(len(vectors)) < 10).astype(int)
    weak_config = NNDescentConfig(
        neighbours=1, longest_list=2, trees=1, leaf_rows=3, max_passes=1
    )
    result_df = find_near_duplicate_vectors(
        make_labelled_df(spark, vectors, labels), label="label", descent=weak_config
    )
    assert_rows(result_df.drop("recall"), brute_force_duplicates(vectors, labels))


def test_nn_descent_finds_edges_missing_from_initial_graph(spark):
    """Two trees with leaf size four initially give a node at most six of its eleven neighbours."""
    vectors = sample_cluster(np.repeat(random_vectors(0, 15), 12, axis=0), 1, 180, 0.03)
    weak_config = NNDescentConfig(trees=2, leaf_rows=4, max_passes=1, target_recall=0.9)
    result_df = find_near_duplicate_vectors(
        make_labelled_df(spark, vectors, np.zeros(180, int)), descent=weak_config
    )
    mean_degree, recall = result_df.agg(F.avg("n_links"), F.first("recall")).first()
    assert recall == pytest.approx(mean_degree / 11)


def test_raises_when_recall_is_below_target(spark):
    df = table(spark, VECTOR_SCHEMA, [(1, [1, 0], 0), (2, [1, 0.01], 0)])
    with pytest.raises(RuntimeError, match="recall is only 0.0"):
        find_near_duplicate_vectors(
            df, descent=NNDescentConfig(trees=1, leaf_rows=1, max_passes=1)
        )


def test_recall_check_samples_probes_until_an_edge_is_found(spark):
    base_vectors = random_vectors(0, 300)
    vectors = np.vstack([base_vectors, sample_cluster(base_vectors[0], 1, 1, 0.05)])
    zero_recall_config = NNDescentConfig(trees=1, leaf_rows=1, probes=10, max_passes=1)
    with pytest.raises(RuntimeError, match="recall is only 0.0"):
        find_near_duplicate_vectors(
            make_labelled_df(spark, vectors, np.zeros(301, int)),
            descent=zero_recall_config,
        )


def test_recall_is_null_when_only_exact_duplicates_match(spark):
    df = table(spark, VECTOR_SCHEMA, [(1, [1, 0], 0), (2, [1, 0], 0), (3, [0, 1], 0)])
    result_df = find_near_duplicate_vectors(df)
    assert dict(result_df.dtypes)["recall"] == "double"
    assert_rows(
        result_df,
        [(1, 1, 1, True, None), (2, 1, 1, False, None), (3, 0, 3, True, None)],
    )


def test_handles_edge_case_vectors_null_and_duplicate_keys_and_column_conflicts(spark):
    matching_rows = [
        (2, [1, 0], 0),
        (2, [1, 0], 0),
        (None, [1e200, 1e198], 0),
        (3, [1e-200, 0], 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 0],
    ] * 2
    unmatched_rows = [
        ([1, 0], 1),
        ([1, 0], None),
        ([1, 0], None),
        ([1, 0, 0], 0),
        *((v, 0) for v in invalid_vectors),
    ]
    df = table(
        spark,
        VECTOR_SCHEMA,
        matching_rows
        + [(vec_id, *row) for vec_id, row in enumerate(unmatched_rows, 10)],
    )
    df = df.withColumns(
        {name: F.lit("clash") for name in ("node", "vector", "key", "n_links")}
    )
    assert_rows(
        find_near_duplicate_vectors(df, label="label").drop("recall"),
        [(2, 3, 2, True), (2, 3, 2, True), (None, 3, 2, False), (3, 3, 2, False)]
        + [(vec_id, 0, vec_id, True) for vec_id in range(10, 10 + len(unmatched_rows))],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(
        table(spark, VECTOR_SCHEMA, []), label="label"
    ).isEmpty()
