"""Approximate maximum inner product search with an LSH Forest (Bawa et al., 2005).

Each tree is a sorted array of long hash codes, so a prefix maps to a contiguous range. A query
descends each tree to its longest matching prefix, then ascends all trees synchronously until it has
enough candidates. Rows are hash-partitioned into shards with one forest each. Queries are
replicated to every shard in blocks, and only each shard's top k results are shuffled for the final
ranking. The candidate budget is calibrated against measured recall.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtally.llm import ragged
from railtally.llm.tasks import (
    Columns,
    columns_to_numpy,
    map_groups,
    get_shuffle_partitions,
)
from railtally.llm.tiles import block_count, explode_block_ids, hash_to_block
from railtally.llm.vectors import (
    HASH_BITS,
    compute_lsh_hashes,
    is_valid_vector,
    to_matrix,
    normalize_rows,
)
from railtally.sources.scratch import materialize_as_parquet

log = logging.getLogger(__name__)

# Sentinel budget for brute-force search, where every row is a candidate.
EXHAUSTIVE = 1 << 62
_QUERY_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class SearchConfig:
    """Index parameters and the target recall, measured on a sample of up to `probes` queries.

    A task holds up to about `tile_rows` rows and as many queries. Lower it for high-dimensional
    vectors.
    """

    trees: int = 96
    tile_rows: int = 65_536
    target_recall: float = 0.96
    probes: int = 128


class Forest:
    """An LSH Forest over one shard's vectors, with all trees concatenated in one sorted array."""

    def __init__(self, vectors: np.ndarray, trees: int):
        self.vectors, self.trees = vectors, trees
        self.rough = (vectors / np.abs(vectors).max()).astype(np.float32)
        self.rough /= np.linalg.norm(self.rough, axis=1).max()
        # An extra coordinate gives every row unit norm, which reduces maximum inner product
        # search to angular search (Neyshabur and Srebro, 2015).
        residual_sq_norms = 1 - np.einsum("ij,ij->i", self.rough, self.rough)
        hashes = self._strings(self.rough, np.sqrt(residual_sq_norms.clip(0)))
        order = np.argsort(hashes, axis=1)
        self.rows = order.ravel().astype(np.int32)
        self.strings = np.take_along_axis(hashes, order, axis=1).ravel()

    def descend(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query hashes and longest matching prefix lengths, by tree and query."""
        hashes = self._strings(normalize_rows(queries), np.zeros(len(queries)))
        positions = np.searchsorted(self.strings, hashes)
        neighbours = (
            self.strings.take(pos, mode="clip") for pos in (positions - 1, positions)
        )
        mismatch = np.minimum(*(neighbour ^ hashes for neighbour in neighbours))
        return hashes, HASH_BITS - np.frexp(mismatch)[1].astype(np.int64)

    def ascend(
        self, queries: np.ndarray, budgets: Sequence[int], least: int
    ) -> Iterator[Iterator[np.ndarray]]:
        """Yield the candidate row indices per query for each budget. `budgets` must be ascending.

        Candidates come from the deepest level where the total hits across trees reach the budget
        and a single tree has `least` hits or more.
        """
        hashes, depth = self.descend(queries)
        level = depth.max(axis=0) + 1
        low = np.zeros_like(hashes)
        high = np.zeros_like(hashes)
        for budget in budgets:
            while True:
                pending = ((high - low).sum(axis=0) < budget) | (
                    (high - low).max(axis=0) < least
                )
                if not (pending := pending & (level > 0)).any():
                    break
                level -= pending
                active = pending & (depth >= level)
                suffix_mask = (1 << (HASH_BITS - level)) - 1
                low[active] = self.strings.searchsorted((hashes & ~suffix_mask)[active])
                high[active] = self.strings.searchsorted(
                    (hashes | suffix_mask)[active], "right"
                )
            yield map(self._rows_within, low.T.copy(), high.T.copy())

    def best(
        self, candidates: np.ndarray, query: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return the top `k` candidates and their exact scores, breaking ties by row order."""
        if len(candidates) > k:
            # Prune in float32: drop candidates below the kth score by more than the rounding error.
            unit_query = normalize_rows(query[None])[0].astype(np.float32)
            approx_scores = self.rough.take(candidates, axis=0) @ unit_query
            tol = 4 * len(query) * np.finfo(np.float32).eps
            candidates = candidates[
                approx_scores >= np.partition(approx_scores, -k)[-k] - tol
            ]
        # Unlike a matrix product, this sums every row in the same order, so equal rows tie exactly.
        scores = np.einsum("ij,j->i", self.vectors[candidates], query)
        order = np.argsort(-scores, kind="stable")[:k]
        return [candidates[order], scores[order]]

    def _strings(self, vectors: np.ndarray, extra_coord: np.ndarray) -> np.ndarray:
        hashes = compute_lsh_hashes(
            np.column_stack([vectors, extra_coord]), range(self.trees)
        )
        return np.ascontiguousarray((hashes | np.arange(self.trees) << HASH_BITS).T)

    def _rows_within(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        is_candidate = np.zeros(len(self.vectors), bool)
        is_candidate[self.rows[ragged.concat_ranges(starts, stops - starts)]] = True
        return np.flatnonzero(is_candidate)


def find_nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's approximate top `k` rows by inner product, excluding its own key.

    The output columns are `query_id`, `rank`, `key`, the exact double-precision `score`, and the
    `recall` measured against brute force. Ties go to the smaller key. Rows with a null key or a
    null, zero or non-finite vector are dropped; all other corpus rows are indexed. Only vectors of
    the same dimension are compared. Rows are deduplicated by key, keeping the minimum vector. Other
    columns are ignored. The result is empty if either input is empty.
    """
    corpus, queries = (_prepare_vectors(df, key, vector) for df in (corpus, queries))
    # Large square tiles minimize shuffle volume, so shrink them only to keep every task busy.
    balanced_size = math.isqrt(
        corpus.count() * queries.count() // get_shuffle_partitions(corpus)
    )
    tile_size = min(
        search.tile_rows, max(balanced_size, math.ceil(search.tile_rows / 8))
    )
    search = replace(search, tile_rows=tile_size)
    budget, recall = _calibrate_budget(corpus, queries, k, search)
    log.info("%d hits per query and shard give a recall of %.3f", budget, recall)
    return _search(corpus, queries, k, [budget], search).select(
        "query_id",
        "rank",
        F.col("id").alias(key),
        "score",
        F.lit(recall).alias("recall"),
    )


def _prepare_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors_df = df.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    valid_df = vectors_df.where(F.col("id").isNotNull() & is_valid_vector("vector"))
    return materialize_as_parquet(
        valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
    )


def _calibrate_budget(
    corpus: DataFrame, queries: DataFrame, k: int, search: SearchConfig
) -> tuple[int, float]:
    """Return the smallest budget that meets the target recall on sampled queries, and its recall.

    The budget doubles at each step. Fall back to exhaustive search if four hits per row are not
    enough.
    """
    doublings = math.ceil(math.log2(max(1, search.tile_rows / k)))
    budgets = [4 * k << shift for shift in range(doublings + 1)]
    sample_df = materialize_as_parquet(
        queries.orderBy(F.xxhash64("id")).limit(search.probes)
    )
    # Measure recall by score rather than id, since tied rows are equally valid neighbours.
    results = (
        _search(corpus, sample_df, k, [*budgets, EXHAUSTIVE], search)
        .toArrow()
        .to_pandas()
    )
    ground_truth = results[results.budget == EXHAUSTIVE]
    is_top_k = results.score >= results.query_id.map(
        ground_truth.groupby("query_id").score.min()
    )
    for budget, hits in is_top_k.groupby(results.budget).sum().items():
        if hits >= search.target_recall * len(ground_truth):
            return int(budget), hits / len(ground_truth)
    return EXHAUSTIVE, 1.0


def _search(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    budgets: Sequence[int],
    search: SearchConfig,
) -> DataFrame:
    n_shards = block_count(F.lit(max(1, corpus.count())), search.tile_rows)
    n_blocks = block_count(F.lit(max(1, queries.count())), search.tile_rows)
    index_df = corpus.select(
        "*", hash_to_block("id", n_shards), explode_block_ids(n_blocks), F.lit(False)
    )
    query_df = queries.select(
        "*", explode_block_ids(n_shards), hash_to_block("id", n_blocks), F.lit(True)
    )
    tiles = index_df.union(query_df).toDF("id", "vector", "shard", "block", "is_query")
    shard_top_k = map_groups(
        tiles.withColumn("dimension", F.size("vector")),
        ["shard", "block", "dimension"],
        partial(_search_tiles, k, budgets, search.trees),
        "budget long, query_id long, id long, score double",
        order=["is_query", "id"],
    )
    rank_window = Window.partitionBy("budget", "query_id").orderBy(
        F.desc("score"), "id"
    )
    ranked_df = shard_top_k.withColumn("rank", F.row_number().over(rank_window))
    return ranked_df.where(F.col("rank") <= k)


def _search_tiles(
    k: int,
    budgets: Sequence[int],
    trees: int,
    tiles: pa.RecordBatch,
    bounds: np.ndarray,
) -> Iterator[Columns]:
    (is_query,) = columns_to_numpy(tiles, "is_query")
    for start, stop in pairwise(bounds):
        query_start = stop - is_query[start:stop].sum()
        if start < query_start < stop:
            shard = tiles[start:query_start]
            queries = tiles[query_start:stop]
            forest = Forest(to_matrix(shard["vector"]), trees)
            for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
                query_batch = queries.slice(offset, _QUERY_BATCH_SIZE)
                yield from _query_forest(
                    forest, shard["id"].to_numpy(), query_batch, k, budgets
                )


def _query_forest(
    forest: Forest,
    ids: np.ndarray,
    query_batch: pa.RecordBatch,
    k: int,
    budgets: Sequence[int],
) -> Iterator[Columns]:
    query_ids = query_batch["id"].to_numpy()
    queries = to_matrix(query_batch["vector"])
    candidate_iter = forest.ascend(queries, budgets, least=k + 1)
    for budget in budgets:
        candidates = (
            repeat(np.arange(len(ids)))
            if budget == EXHAUSTIVE
            else next(candidate_iter)
        )
        results = [
            forest.best(indices[ids[indices] != query_id], query, k)
            for query_id, query, indices in zip(query_ids, queries, candidates)
        ]
        result_query_ids = np.repeat(
            query_ids, [len(indices) for indices, _ in results]
        )
        neighbours, scores = map(np.concatenate, zip(*results))
        yield np.full(len(result_query_ids), budget), result_query_ids, ids[
            neighbours
        ], scores
