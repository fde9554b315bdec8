"""Tests for nearest-neighbour search against brute-force inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from railtally.llm import queries
from railtally.llm.prefix_forest import Forest, SearchConfig, find_nearest_neighbours
from railtally.llm.vectors import HASH_BITS
from tests.compare import assert_rows
from tests.llm.corpus import random_vectors, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result_df, vectors, query_ids, k):
    """Return recall@k, asserting that scores are exact and ranked in descending order."""
    rows, hits = sorted(result_df.collect()), 0
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        neighbours = [row for row in rows if row.query_id == query_id]
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        exact_scores = sorted((scores[row.vec_id] for row in neighbours), reverse=True)
        assert [row.score for row in neighbours] == pytest.approx(
            exact_scores, abs=1e-12
        )
        scores[query_id] = -np.inf
        hits += len(
            {row.vec_id for row in neighbours}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(query_ids))


def test_trees_descend_to_longest_prefix_and_ascend_synchronously():
    forest = Forest(random_vectors(0, 500), trees=4)
    query_vectors = random_vectors(1, 10)
    hashes, depths = forest.descend(query_vectors)
    _, candidates = forest.ascend(query_vectors, [10, 40], least=1)
    rows = forest.rows.reshape(4, -1)
    sorted_hashes = forest.strings.reshape(4, -1)
    for query_hashes, query_depths, query_candidates in zip(
        hashes.T, depths.T, candidates, strict=True
    ):
        prefix_lengths = HASH_BITS - np.frexp(sorted_hashes ^ query_hashes[:, None])[1]
        assert list(query_depths) == list(prefix_lengths.max(axis=1))
        level = max(
            level for level in range(HASH_BITS) if (prefix_lengths >= level).sum() >= 40
        )
        assert (
            set(query_candidates) == set(rows[prefix_lengths >= level])
            and len(query_candidates) < 250
        )


def test_tiled_search_meets_recall_target_with_varying_norms(spark):
    vectors = random_vectors(0, 1500) * np.linspace(0.2, 3, 1500)[:, None]
    vectors[1000:] = vectors[999]
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    config = SearchConfig(trees=32, tile_rows=400, probes=40)
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 3 = 0"), 10, search=config
    )
    assert compute_recall(result_df, vectors, range(0, 1500, 3), 10) >= 0.9


def test_handles_ties_invalid_vectors_duplicate_keys_and_column_collisions(spark):
    valid_rows = [
        (1, [1, 0]),
        (4, [2, 1]),
        (3, [2, 1]),
        (3, [2, 1]),
        (2, [-1, 5]),
        (9, [1, 1, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [9, None],
        [9, float("nan")],
        [float("inf"), 0],
    ]
    vectors_df = table(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, (None, [9, 9]), *enumerate(invalid_vectors, 10)],
    )
    vectors_df = vectors_df.withColumns(
        {name: F.lit("clash") for name in ("id", "score", "rank", "vector")}
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id > 8"), 20
    )
    assert_rows(
        result_df.drop("recall"), [(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 2, -1.0)]
    )


def test_handles_empty_tables(spark):
    vectors_df = table(spark, VECTOR_SCHEMA, [(1, [1.0])])
    empty_df = table(spark, VECTOR_SCHEMA, [])
    assert find_nearest_neighbours(empty_df, vectors_df, 3).isEmpty()
    assert find_nearest_neighbours(vectors_df, empty_df, 3).isEmpty()


def test_meets_recall_target_on_sample_data(spark, sample_data):
    rows = sorted(queries.read_table(spark, sample_data, "embeddings").collect())
    vectors = np.array([row.embedding for row in rows])
    result_df = queries.embedding_neighbours(spark, sample_data)
    assert compute_recall(result_df, vectors, range(0, len(rows), 20), 20) >= 0.9
