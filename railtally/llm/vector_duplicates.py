"""Cluster near-duplicate embeddings with NN-descent (Dong, Charikar and Li, 2011).

Each distinct vector is a node with a list of its nearest known neighbours. The lists are seeded
from random projection trees and refined by local joins, which compare a node's neighbours pairwise.
A link is an edge whose cosine similarity meets the threshold. A list that is full of links may be
missing others, so its capacity doubles. A node whose list is full at maximum capacity is saturated,
as is its component. Saturated components are completed by an exact search of all nodes in range,
and their links are counted exactly in tiles without being materialised. Recall is estimated by
brute force on a sample of probe nodes, and more trees are added if it is too low.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from railtally.llm.components import find_connected_components, with_component
from railtally.llm.tasks import (
    Columns,
    columns_to_numpy,
    find_group_offsets,
    map_batches,
    map_groups,
    get_shuffle_partitions,
    with_computed_columns,
)
from railtally.llm.tiles import block_count, explode_block_ids, hash_to_block
from railtally.llm.vectors import (
    compute_lsh_hashes,
    is_valid_vector,
    to_matrix,
    normalize_rows,
)
from railtally.operators.joins import broadcast_if_small, join_skew_aware
from railtally.sources.scratch import materialize_as_parquet

log = logging.getLogger(__name__)

_EDGE_SCHEMA = "node long, other long, cosine double"
# In radians. Well above the rounding error of arccos, so rounding never prunes a link.
_ANGLE_TOLERANCE = 1e-5
# Probe blocks are broadcast, so their size is capped. The number of blocks is not limited.
_PROBE_BLOCK_ROWS = 16_000
_PROBE_BATCH_SIZE = 1_000


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings. List capacity starts at `neighbours` and doubles up to `longest_list`.

    Each pass seeds from `trees` new trees and iterates until no new links are found. Passes repeat
    until `target_recall` is met; missing it after `max_passes` is an error. The recall estimate
    samples about `probes` nodes, then more until `linked_probes` have a link or none are left.
    """

    threshold: float = 0.98
    neighbours: int = 8
    longest_list: int = 32
    trees: int = 12
    leaf_rows: int = 128
    tile_rows: int = 2_048
    probes: int = 1_000
    target_recall: float = 0.99
    max_passes: int = 8
    linked_probes: int = 300


def find_near_duplicate_vectors(
    df: DataFrame,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    label: str | None = None,
    descent: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Return each row's key, `n_links`, `component_id`, `kept` flag and the estimated `recall`.

    Rows are linked if their double-precision cosine similarity meets the threshold and they have
    the same dimension and `label`. `component_id` is the minimum key in the connected component,
    and the row with that key is kept. Rows with a null label or a null, zero or non-finite vector
    have no links. Exact duplicates are linked to each other. A row with a null key is kept only if
    all keys in its component are null. Other columns are ignored, and empty input gives empty
    output. `recall` is null if no two distinct vectors are linked, as it cannot then be measured.
    """
    selected = df.select(
        F.col(key_col), F.col(vector_col), F.col(label) if label else F.lit(0)
    )
    is_comparable = is_valid_vector("vector") & F.col("label").isNotNull()
    df = materialize_as_parquet(
        selected.toDF("key", "vector", "label").select(
            "key",
            "vector",
            F.monotonically_increasing_id().alias("row"),
            F.xxhash64("label", F.size("vector")).alias("space"),
            F.when(
                is_comparable, F.sha2(F.to_json(F.struct("label", "vector")), 256)
            ).alias("digest"),
        )
    )
    nodes = materialize_as_parquet(
        df.filter(F.col("digest").isNotNull())
        .groupBy("digest", "space", "vector")
        .agg(F.min("row").alias("node"), F.count("*").alias("copies"))
    )
    clustered, recall = _cluster_nodes(nodes.drop("digest"), descent)
    by_digest = nodes.select("digest", "node").join(clustered, "node")
    members = df.join(by_digest, "digest", "left").select(
        "key",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "row").alias("component"),
    )
    component_ids = members.groupBy("component").agg(F.min("key").alias("component_id"))
    return join_skew_aware(members, component_ids, ["component"]).select(
        F.col("key").alias(key_col),
        "n_links",
        "component_id",
        F.col("key").eqNullSafe(F.col("component_id")).alias("kept"),
        F.lit(recall).cast("double").alias("recall"),
    )


def _cluster_nodes(
    nodes: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, float | None]:
    """Return each node's `component` and `n_links`, along with the estimated recall."""
    graph = None
    probes = _sample_recall_probes(nodes, descent)
    for first_tree in range(0, descent.max_passes * descent.trees, descent.trees):
        trees = range(first_tree, first_tree + descent.trees)
        graph = _merge_neighbour_lists(
            graph, _generate_seed_edges(nodes, trees, descent), descent
        )
        counts = _compute_convergence_counts(graph)
        previous_counts = None
        while counts != previous_counts:
            graph = _merge_neighbour_lists(
                graph, _run_local_joins(graph, nodes, descent), descent
            )
            counts, previous_counts = _compute_convergence_counts(graph), counts
        clustered = _filter_and_count_edges(graph, nodes, descent)
        recall = _estimate_recall(clustered, probes)
        if recall is None:
            return clustered, None
        log.info("%d trees give a recall of %.4f", trees.stop, recall)
        if recall >= descent.target_recall:
            return clustered, recall
    raise RuntimeError(f"The recall is only {recall:.4f}; allow more trees or passes")


def _generate_seed_edges(
    nodes: DataFrame, trees: range, descent: NNDescentConfig
) -> DataFrame:
    """Generate candidate edges within each leaf, a run of consecutive nodes in LSH hash order."""

    def hash_vectors(vectors: pa.Array) -> Columns:
        dimensions = vectors.value_lengths().to_numpy()
        hashes = np.empty((len(vectors), len(trees)), np.int64)
        for dimension in np.unique(dimensions):
            mask = dimensions == dimension
            hashes[mask] = compute_lsh_hashes(
                normalize_rows(to_matrix(vectors.filter(mask))), trees
            )
        return [pa.FixedSizeListArray.from_arrays(hashes.ravel(), len(trees))]

    def propose_leaf_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            leaf_offsets = np.arange(0, len(batch), descent.leaf_rows)
            yield from _propose_neighbours(
                tree_config,
                batch,
                np.union1d(find_group_offsets(batch, sort_keys[:2]), leaf_offsets),
            )

    # All trees contribute to a neighbour list, so apart from links each proposes only a share of it.
    tree_config = replace(
        descent, neighbours=math.ceil(2 * descent.neighbours / len(trees))
    )
    sort_keys = ["tree", "space", "string", "luck"]
    hashed_nodes = (
        with_computed_columns(
            nodes, F.col("vector"), hash_vectors, "strings array<long>"
        )
        .select(
            "node", "space", "vector", F.posexplode("strings").alias("tree", "string")
        )
        .withColumns({"luck": F.xxhash64("node", "tree"), "bar": F.lit(-np.inf)})
        .repartitionByRange(get_shuffle_partitions(nodes), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return map_batches(hashed_nodes, propose_leaf_edges, _EDGE_SCHEMA)


def _run_local_joins(
    graph: DataFrame, nodes: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Generate candidate edges within each neighbourhood that has changed.

    A neighbourhood consists of a node, its neighbours and its nearest reverse neighbours.
    """
    forward_edges = graph.filter(~F.col("crowded")).select("node", F.inline("list"))
    nearest_first = Window.partitionBy("other").orderBy(F.desc("cosine"), "node")
    reverse_edges = forward_edges.withColumn(
        "place", F.row_number().over(nearest_first)
    )
    reverse_edges = reverse_edges.filter(F.col("place") <= descent.neighbours).select(
        "other", "node", "is_new"
    )
    members = (
        forward_edges.select("node", "other", "is_new")
        .union(reverse_edges)
        .groupBy(F.col("node").alias("centre"))
        .agg(F.collect_set("other").alias("others"), F.max("is_new").alias("changed"))
        .filter("changed")
        .select(
            "centre", F.explode(F.array_append("others", F.col("centre"))).alias("node")
        )
    )
    node_vectors = nodes.join(graph.select("node", "bar"), "node").select(
        "node", "vector", "bar"
    )
    neighbourhoods = join_skew_aware(members, node_vectors, ["node"])
    return map_groups(
        neighbourhoods,
        ["centre"],
        partial(_propose_neighbours, descent),
        _EDGE_SCHEMA,
        order=["node"],
    )


def _merge_neighbour_lists(
    graph: DataFrame | None, candidates: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Merge existing and candidate neighbours into each node's top-k `list`, nearest first.

    `bar` is the similarity a new candidate must exceed. A saturated (`crowded`) node accepts no
    more candidates but keeps its farthest link as `bridge`, which connects most saturated
    components before the exact search.
    """
    edges = candidates.withColumn("is_new", F.lit(True))
    if graph is not None:
        existing_edges = F.array_compact(F.array_append("list", F.col("bridge")))
        edges = edges.unionByName(
            graph.select("node", F.inline(existing_edges)).withColumn(
                "is_new", F.lit(False)
            )
        )
    # Hub nodes receive many candidates. Deduplicate pairs, and have each task emit only its top k.
    unique_edges = (
        edges.groupBy("node", "other")
        .agg(F.max("cosine").alias("cosine"), F.min("is_new").alias("is_new"))
        .withColumn("edge", F.struct("cosine", "other", "is_new"))
    )
    is_link = F.col("cosine") >= descent.threshold
    farthest_link = F.min(F.when(is_link, F.col("edge")))
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    )
    neighbour_lists = (
        unique_edges.withColumn("place", rank)
        .filter(F.col("place") <= descent.longest_list)
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list("edge"), asc=False).alias("list"),
            F.count_if(is_link).alias("links"),
        )
        .join(unique_edges.groupBy("node").agg(farthest_link.alias("bridge")), "node")
    )
    capacity = _neighbour_list_capacity(F.col("links"), descent)
    is_saturated = F.col("links") >= descent.longest_list
    min_similarity = F.coalesce(
        F.try_element_at("list.cosine", capacity), F.lit(-np.inf)
    )
    return materialize_as_parquet(
        neighbour_lists.withColumns(
            {
                "crowded": is_saturated,
                "bar": F.when(is_saturated, np.inf).otherwise(min_similarity),
                "list": F.slice("list", 1, capacity),
            }
        )
    )


def _neighbour_list_capacity(link_count: Column, descent: NNDescentConfig) -> Column:
    """Return the capacity, doubled until it exceeds `link_count` and capped at `longest_list`."""
    capacity = F.when(F.lit(False), 0)
    length = descent.neighbours
    while length < descent.longest_list:
        capacity = capacity.when(link_count < length, length)
        length = 2 * length
    return capacity.otherwise(descent.longest_list)


def _compute_convergence_counts(graph: DataFrame) -> tuple[int, int]:
    """Count saturated nodes and unsaturated nodes' links. Iteration ends when neither changes."""
    unsaturated_links = F.sum(F.when(~F.col("crowded"), F.col("links")))
    return tuple(graph.agg(F.count_if("crowded"), unsaturated_links).first())


def _filter_and_count_edges(
    graph: DataFrame, nodes: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Filter edges by the threshold, and return each node's component and linked row count."""
    pairs = materialize_as_parquet(
        graph.select("node", F.inline(F.array_append("list", F.col("bridge"))))
        .filter(F.col("cosine") >= descent.threshold)
        .select(
            F.least("node", "other").alias("node"),
            F.greatest("node", "other").alias("other"),
        )
        .distinct()
    )
    labels, saturated_components = _merge_saturated_components(
        find_connected_components(pairs), graph.filter("crowded"), nodes, descent
    )
    nodes = with_component(nodes, labels)

    list_counts = (
        pairs.union(pairs.select("other", "node"))
        .join(nodes.join(saturated_components, "component", "left_anti"), "node")
        .select("other", "copies")
    )
    members = nodes.join(saturated_components, "component", "left_semi")
    block_counts = members.groupBy("component").agg(
        block_count(F.count("*"), descent.tile_rows).alias("blocks")
    )
    tiles = (
        join_skew_aware(members, block_counts, ["component"])
        .withColumn("own", hash_to_block("node", F.col("blocks")))
        .withColumn("met", explode_block_ids(F.col("blocks")))
        .withColumns({"low": F.least("own", "met"), "high": F.greatest("own", "met")})
    )
    count_tile_edges = partial(_count_edges_in_tiles, descent.threshold)
    tile_counts = map_groups(
        tiles,
        ["component", "low", "high"],
        count_tile_edges,
        "node long, linked long",
        ["own"],
    )
    totals = (
        tile_counts.union(list_counts)
        .groupBy("node")
        .agg(F.sum("linked").alias("linked"))
    )
    n_links = F.coalesce("linked", F.lit(0)) + F.col("copies") - 1
    nodes_with_counts = nodes.join(totals, "node", "left")
    return materialize_as_parquet(
        nodes_with_counts.select("node", "component", n_links.alias("n_links"))
    )


def _merge_saturated_components(
    labels: DataFrame,
    saturated_nodes: DataFrame,
    nodes: DataFrame,
    descent: NNDescentConfig,
) -> tuple[DataFrame, DataFrame]:
    """Merge components until no saturated component has a link to another component.

    Return the updated labels and the saturated components. Only saturated nodes drop links from
    their lists, so this recovers all dropped links, plus any links of a saturated component that
    NN-descent missed. Newly merged nodes are searched in the next iteration.
    """
    unsearched = nodes.select("node", "space", "vector")
    while True:
        lookup = broadcast_if_small(labels)
        saturated_components = materialize_as_parquet(
            saturated_nodes.join(lookup, "node").select("component").distinct()
        )
        saturated_components = broadcast_if_small(saturated_components)
        if saturated_components.isEmpty():
            return lookup, saturated_components
        labelled = with_component(unsearched, lookup)
        members = labelled.join(saturated_components, "component", "left_semi")
        links = _find_cross_component_edges(
            members,
            labelled.join(saturated_components, "component", "left_anti"),
            descent,
        )
        if links.isEmpty():
            return lookup, saturated_components
        labels = find_connected_components(labels.union(links))
        remaining = with_component(nodes, lookup).join(
            saturated_components, "component", "left_anti"
        )
        unsearched = remaining.select(unsearched.columns)


def _find_cross_component_edges(
    members: DataFrame, other_nodes: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Pair each `component` with the other saturated components (`crowd`) it has a link to.

    The `members` of each saturated component are hashed into blocks. Each block is compared with
    the query nodes in its range, in chunks of bounded size identified by `sitting`.
    """
    block_keys = ["crowd", "block"]
    num_blocks = block_count(F.count("*"), descent.tile_rows).alias("blocks")
    block_id = hash_to_block("node", F.col("blocks"))
    all_block_ids = explode_block_ids(F.col("blocks"))
    with_block_counts = join_skew_aware(
        members, members.groupBy("component").agg(num_blocks), ["component"]
    )
    block_members = materialize_as_parquet(
        with_block_counts.withColumns(
            {"crowd": F.col("component"), "block": block_id}
        ).drop("blocks")
    )
    candidates = _find_candidate_blocks(block_members, other_nodes, descent)
    chunk_counts = candidates.groupBy(*block_keys).agg(num_blocks)

    def assign_chunks(df: DataFrame, chunk_id: Column, is_member: bool) -> DataFrame:
        return join_skew_aware(df, chunk_counts, block_keys).select(
            *block_keys,
            chunk_id.alias("sitting"),
            F.lit(is_member).alias("is_host"),
            "component",
            "vector",
        )

    query_nodes = join_skew_aware(
        candidates,
        other_nodes.union(block_members.select(other_nodes.columns)),
        ["node"],
    )
    tiles = assign_chunks(query_nodes, block_id, False).union(
        assign_chunks(block_members, all_block_ids, True)
    )
    verify_links = partial(_find_linked_components, descent.threshold)
    links = map_groups(
        tiles,
        [*block_keys, "sitting"],
        verify_links,
        "component long, crowd long",
        ["is_host"],
    )
    return materialize_as_parquet(links.distinct())


def _find_candidate_blocks(
    hosts: DataFrame, other_nodes: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Pair each `node` with every `block` of another component that is near enough for a link.

    `hosts` holds the members of the saturated components, keyed by `crowd` and `block`.
    """
    balls = map_groups(
        hosts,
        ["crowd", "block"],
        partial(_compute_bounding_balls, descent.threshold),
        "space long, crowd long, block long, reach double, vector array<double>",
    )
    balls = materialize_as_parquet(balls).withColumn("is_ball", F.lit(True))
    nodes = other_nodes.withColumn("in_crowd", F.lit(False)).union(
        hosts.select(*other_nodes.columns, F.lit(True))
    )
    num_blocks = block_count(F.count("*"), descent.tile_rows)
    node_block_counts = nodes.groupBy("space").agg(num_blocks.alias("downs"))
    grid = materialize_as_parquet(
        node_block_counts.join(
            balls.groupBy("space").agg(num_blocks.alias("acrosses")), "space"
        )
    )
    grid = broadcast_if_small(grid)
    num_node_blocks = F.col("downs")
    num_ball_blocks = F.col("acrosses")
    nodes = nodes.join(grid, "space").select(
        *nodes.columns,
        hash_to_block("node", num_node_blocks).alias("down"),
        explode_block_ids(num_ball_blocks).alias("across"),
    )
    balls = balls.join(grid, "space").select(
        *balls.columns,
        explode_block_ids(num_node_blocks).alias("down"),
        hash_to_block(F.struct("crowd", "block"), num_ball_blocks).alias("across"),
    )
    tiles = nodes.unionByName(balls, allowMissingColumns=True).fillna(0).fillna(False)
    tile_keys = ["space", "down", "across"]
    schema = "node long, crowd long, block long"
    return materialize_as_parquet(
        map_groups(tiles, tile_keys, _match_nodes_to_balls, schema, ["is_ball"])
    )


def _estimate_recall(clustered: DataFrame, probes: DataFrame) -> float | None:
    """Return the mean fraction of true links found per probe, or None if there are no probes."""
    found_links = F.col("n_links") - (F.col("copies") - 1)
    return (
        clustered.join(probes, "node")
        .agg(F.avg(found_links / F.col("true_links")))
        .first()[0]
    )


def _sample_recall_probes(nodes: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Randomly sample nodes that have `true_links` to other vectors, taking all if there are few.

    The sample is independent of the search, so the same probes are reused for every pass.
    """
    num_nodes = nodes.count()
    start = 0
    block_size = max(1, descent.probes)
    probes = []
    hash_bucket = F.pmod(F.xxhash64("space", "vector"), F.lit(num_nodes))
    while start < num_nodes and len(probes) < descent.linked_probes:
        block = nodes.filter(
            hash_bucket.between(start, start + block_size - 1)
        ).toArrow()
        if len(block):
            probes += _count_true_edges(block, nodes, descent)
        start = start + block_size
        block_size = min(4 * block_size, _PROBE_BLOCK_ROWS)
    log.info("The audit rests on %d linked probes", len(probes))
    schema = "node long, copies long, true_links long"
    return broadcast_if_small(nodes.sparkSession.createDataFrame(probes, schema))


def _count_true_edges(
    block: pa.Table, nodes: DataFrame, descent: NNDescentConfig
) -> list[Row]:
    """Return `node`, `copies` and the exact `true_links` count for each linked probe in a block."""
    (probes,) = block.sort_by("space").combine_chunks().to_batches()
    offsets = np.union1d(
        find_group_offsets(probes, ["space"]),
        np.arange(0, len(probes), _PROBE_BATCH_SIZE),
    )
    broadcast_probes = nodes.sparkSession.sparkContext.broadcast(probes)

    def count_by_brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        node, copies, spaces = columns_to_numpy(
            broadcast_probes.value, "node", "copies", "space"
        )
        counts = np.zeros(len(node), np.int64)
        for batch in batches:
            for start, stop in pairwise(offsets):
                if len(
                    candidates := batch.filter(
                        batch["space"].to_numpy() == spaces[start]
                    )
                ):
                    is_link = (
                        _cosine_similarities(
                            broadcast_probes.value[start:stop], candidates
                        )
                        >= descent.threshold
                    )
                    counts[start:stop] += is_link @ candidates["copies"].to_numpy()
        yield node[counts > 0], copies[counts > 0], counts[counts > 0]

    linked_probes = (
        map_batches(nodes, count_by_brute_force, "node long, copies long, near long")
        .groupBy("node", "copies")
        .agg((F.sum("near") - F.col("copies")).alias("true_links"))
        .filter(F.col("true_links") > 0)
        .collect()
    )
    broadcast_probes.destroy()
    return linked_probes


def _cosine_similarities(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
    return (
        normalize_rows(to_matrix(left["vector"]))
        @ normalize_rows(to_matrix(right["vector"])).T
    )


def _propose_neighbours(
    descent: NNDescentConfig, seats: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    """Compare nodes pairwise within each small group, and yield their candidate neighbours."""
    node, min_similarity = columns_to_numpy(seats, "node", "bar")
    starts = bounds[:-1]
    shapes = np.stack(
        [np.diff(bounds), seats["vector"].value_lengths().to_numpy()[starts]], axis=1
    )
    for shape in np.unique(shapes, axis=0):
        group_size, positions = shape[0], np.arange(shape[0])
        row_idx = starts[(shapes == shape).all(axis=1), None] + positions
        vectors = normalize_rows(
            to_matrix(seats["vector"].take(row_idx.ravel()))
        ).reshape(-1, *shape)
        cosines = vectors @ vectors.transpose(0, 2, 1)
        cosines[:, positions, positions] = -np.inf

        sorted_cosines = np.sort(cosines, axis=2)
        neighbour_cutoff, link_cutoff = (
            sorted_cosines[..., max(0, group_size - k), None]
            for k in (descent.neighbours, descent.longest_list)
        )
        is_link = cosines >= descent.threshold
        min_link_cosine = cosines.min(
            axis=2, keepdims=True, where=is_link, initial=np.inf
        )
        is_candidate = (
            (cosines >= neighbour_cutoff)
            | (is_link & (cosines >= link_cutoff))
            | (cosines == min_link_cosine)
        )
        group, src, dst = np.nonzero(
            is_candidate & (cosines > min_similarity[row_idx][..., None])
        )
        yield node[row_idx[group, src]], node[row_idx[group, dst]], cosines[
            group, src, dst
        ]


def _compute_bounding_balls(
    threshold: float, hosts: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    """Yield each block's medoid and the minimum similarity to it that a linked node can have.

    By the triangle inequality, the maximum angle is the block's radius plus the threshold angle.
    """
    unit_vectors = normalize_rows(to_matrix(hosts["vector"]))
    medoid_indices = []
    radii = []
    for start, stop in pairwise(bounds):
        block = unit_vectors[start:stop]
        medoid_indices.append(start + np.argmax(block @ block.sum(axis=0)))
        radii.append(
            np.arccos(np.clip((block @ unit_vectors[medoid_indices[-1]]).min(), -1, 1))
        )
    angles = np.array(radii) + np.arccos(np.clip(threshold, -1, 1)) + _ANGLE_TOLERANCE
    min_similarity = np.where(angles < np.pi, np.cos(angles), -np.inf)
    medoids = hosts.take(medoid_indices)
    yield *columns_to_numpy(
        medoids, "space", "crowd", "block"
    ), min_similarity, medoids["vector"]


def _match_nodes_to_balls(
    tiles: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    """Match each tile's nodes to the bounding balls that contain them.

    Two saturated components are compared in one direction only, from the lower ID to the higher.
    """
    columns = ("node", "component", "in_crowd", "crowd", "block", "reach", "is_ball")
    node, component, in_saturated, ball_component, block, min_similarity, is_ball = (
        columns_to_numpy(tiles, *columns)
    )
    for start, split, stop in _iter_two_sided_tiles(bounds, is_ball):
        node_idx, ball_idx = np.nonzero(
            _cosine_similarities(tiles[start:split], tiles[split:stop])
            >= min_similarity[split:stop]
        )
        node_idx = start + node_idx
        ball_idx = split + ball_idx
        mask = ~in_saturated[node_idx] | (
            component[node_idx] < ball_component[ball_idx]
        )
        yield node[node_idx[mask]], ball_component[ball_idx[mask]], block[
            ball_idx[mask]
        ]


def _find_linked_components(
    threshold: float, seats: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    component, target_component, is_member = columns_to_numpy(
        seats, "component", "crowd", "is_host"
    )
    has_link = np.zeros(len(seats), bool)
    for start, split, stop in _iter_two_sided_tiles(bounds, is_member):
        is_link = (
            _cosine_similarities(seats[start:split], seats[split:stop]) >= threshold
        )
        has_link[start:split] = is_link.any(axis=1)
    yield component[has_link], target_component[has_link]


def _iter_two_sided_tiles(
    bounds: np.ndarray, is_right_side: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, split and stop offsets of each tile that has rows on both sides."""
    for start, stop in pairwise(bounds):
        if start < (split := stop - is_right_side[start:stop].sum()) < stop:
            yield start, split, stop


def _count_edges_in_tiles(
    threshold: float, tiles: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    node, copies, node_block, low_block, high_block = columns_to_numpy(
        tiles, "node", "copies", "own", "low", "high"
    )
    link_counts = np.zeros(len(tiles), np.int64)
    for start, stop in pairwise(bounds):
        split = start + (node_block[start:stop] == low_block[start]).sum()
        if low_block[start] == high_block[start]:
            is_link = (
                _cosine_similarities(tiles[start:stop], tiles[start:stop]) >= threshold
            )
            np.fill_diagonal(is_link, False)
            link_counts[start:stop] = is_link @ copies[start:stop]
        elif start < split < stop:
            is_link = (
                _cosine_similarities(tiles[start:split], tiles[split:stop]) >= threshold
            )
            link_counts[start:split] = is_link @ copies[split:stop]
            link_counts[split:stop] = copies[start:split] @ is_link
    yield node, link_counts
