"""Near-duplicate text detection: b-bit MinHash finds candidates, full shingle sets verify them.

Each distinct text is a node, and nodes that share an LSH band bucket are candidates. Only the
connected components matter, so candidates that are already connected are never compared:

1. Each node is compared with the pivot of one of its buckets, the one with the most similar
   signature. This connects a large cluster of near-duplicates with one comparison per node.
2. Buckets that still span several components are scanned in tiles. Signatures are compared across
   components, and a node is verified against each block of texts that contains a likely match.

No bucket or component is ever collected into one task, and its full pair list is never built.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.columns import nulls_last_key
from railtally.llm import ragged
from railtally.llm.components import find_connected_components, with_component
from railtally.llm.minhash import MinHash
from railtally.llm.tasks import (
    ROW_BYTES,
    Columns,
    columns_to_numpy,
    map_groups,
    sanitize_utf8,
    iter_value_slices,
    with_computed_columns,
)
from railtally.llm.tiles import block_count, explode_block_ids, hash_to_block
from railtally.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    join_skew_aware,
)
from railtally.sources.scratch import materialize_as_parquet, generate_unique_name

TILE_SIGNATURES = 1024
TILE_BYTES = 1 << 20
# Retry with new pivots while a tiled scan would exceed this many comparisons per bucket member.
_SWEEP_COMPARISONS = 500


def find_near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Return the `key`, `n_shingles`, `component_id` and `kept` flag for each row.

    Documents are linked if the Jaccard similarity of their full shingle sets meets the threshold.
    `component_id` is the minimum key in the connected component, and the row with that key is kept.
    Null texts and texts without words have no shingles and no links. Duplicate rows get identical
    results. A row with a null key is linked like any other, but kept only if every key in its
    group is null. Other columns are ignored, and empty input produces empty output.
    """
    members = _assign_components(docs, key, text, minhash)
    groups = members.groupBy("component").agg(F.min("key").alias("component_id"))
    return join_skew_aware(members, groups, ["component"]).select(
        F.col("key").alias(key),
        "n_shingles",
        "component_id",
        F.col("key").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the minimum key is kept, nulls last. Rows with the same key and text are
    deduplicated to one.
    """
    members = _assign_components(docs, key, text, minhash).withColumn(
        "rank", nulls_last_key("key", "digest")
    )
    groups = members.groupBy("component").agg(F.min("rank").alias("best"))
    duplicates = materialize_as_parquet(
        join_skew_aware(members, groups, ["component"])
        .groupBy("key", "digest")
        .agg(
            F.count("*").alias("rows"),
            F.max(F.col("rank") == F.col("best")).alias("stays"),
        )
        .filter((F.col("rows") > 1) | ~F.col("stays"))
    )
    join_cols = [generate_unique_name(), generate_unique_name()]
    keyed_docs = docs.withColumns(dict(zip(join_cols, [F.col(key), _digest(text)])))

    def join_docs(rows: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(rows.select("key", "digest").toDF(*join_cols))
        return join_null_safe(keyed_docs, keys, join_cols, how)

    # Partial aggregation removes duplicates within each partition before the shuffle.
    full_row = F.any_value(F.struct("*")).alias("row")
    deduplicated = (
        join_docs(duplicates.filter("stays"), "left_semi")
        .groupBy(*join_cols)
        .agg(full_row)
    )
    return (
        join_docs(duplicates, "left_anti")
        .union(deduplicated.select("row.*"))
        .drop(*join_cols)
    )


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(sanitize_utf8(text), 256))


def _assign_components(
    docs: DataFrame, key: str, text: str, minhash: MinHash
) -> DataFrame:
    """Return the `key`, text `digest`, `n_shingles` and `component` of each row."""
    docs = docs.select(
        F.col(key).alias("key"),
        sanitize_utf8(text).alias("text"),
        _digest(text).alias("digest"),
    )
    sketches = with_computed_columns(
        docs,
        F.col("text"),
        partial(_compute_sketches, minhash),
        "n_shingles long, signature binary, buckets array<long>",
    )
    metadata_cols = {
        "row": F.monotonically_increasing_id(),
        "bytes": F.octet_length("text") + ROW_BYTES,
    }
    rows = materialize_as_parquet(sketches.withColumns(metadata_cols).drop("text"))
    digest_nodes = materialize_as_parquet(
        rows.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("row").alias("node"))
    )
    nodes = rows.withColumnRenamed("row", "node")
    node_buckets = nodes.join(
        broadcast_if_small(digest_nodes.select("node")), "node", "left_semi"
    ).select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .count()
        .filter(F.col("count") > 1)
        .select("bucket")
    )
    bucket_members = materialize_as_parquet(
        join_skew_aware(node_buckets, shared_buckets, ["bucket"], "left_semi")
    )
    candidates = nodes.join(
        bucket_members.select("node").distinct(), "node", "left_semi"
    )
    candidates = materialize_as_parquet(
        candidates.select("node", "digest", "bytes", "signature")
    )
    # This is the second and final scan of the corpus.
    candidate_digests = broadcast_if_small(candidates.select("digest", "node"))
    texts = materialize_as_parquet(
        docs.join(candidate_digests, "digest").select("node", "text").distinct()
    )

    labels = _link_candidates(bucket_members, candidates.drop("digest"), texts, minhash)
    members = rows.join(digest_nodes, "digest", "left").select(
        "key", "digest", "n_shingles", F.coalesce("node", "row").alias("node")
    )
    return with_component(members, broadcast_if_small(labels)).drop("node")


def _link_candidates(
    bucket_members: DataFrame, sketches: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute connected components over the verified edges between nodes that share a bucket."""
    sketch_lookup = broadcast_if_small(sketches)
    labels = bucket_members.select("node", F.col("node").alias("component")).limit(0)
    members = bucket_members.withColumn("component", F.col("node"))
    previous_pairs = float("inf")
    for attempt in count():
        assignments = _assign_to_pivots(members, sketch_lookup, minhash, attempt)
        labels = find_connected_components(
            labels.union(_verify_candidates(assignments, texts, minhash))
        )
        members = with_component(members.drop("component"), broadcast_if_small(labels))
        unresolved_buckets = materialize_as_parquet(
            _find_multi_component_buckets(members)
        )
        pair_count = F.sum(F.col("size").cast("double") * F.col("outsiders"))
        n_members, remaining_pairs = unresolved_buckets.agg(
            F.sum("size"), pair_count
        ).first()
        if not n_members:
            return labels
        members = members.select("node", "bucket", "component")
        members = members.join(broadcast_if_small(unresolved_buckets), "bucket")
        if (
            remaining_pairs <= _SWEEP_COMPARISONS * n_members
            or remaining_pairs > previous_pairs / 2
        ):
            break
        previous_pairs = remaining_pairs
    assignments = _assign_to_candidate_blocks(members, sketches, minhash)
    return find_connected_components(
        labels.union(_verify_candidates(assignments, texts, minhash))
    )


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return buckets that span several components, with their `size` and `largest` component.

    `outsiders` is the number of members outside the largest component.
    """
    return (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max_by("component", "count").alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter(F.col("outsiders") > 0)
    )


def _assign_to_pivots(
    members: DataFrame, sketches: DataFrame, minhash: MinHash, attempt: int
) -> DataFrame:
    """Assign each node to the pivot outside its component with the highest estimated similarity.

    All buckets select their pivot by the same hash, so a cluster's assignments lead to one root.
    """
    pivot_rank = F.xxhash64("node", F.lit(attempt))
    pivots = members.groupBy("bucket").agg(
        F.min_by("node", pivot_rank).alias("block"),
        F.min_by("component", pivot_rank).alias("pivot_component"),
    )
    candidate_pairs = (
        join_skew_aware(members, pivots, ["bucket"])
        .filter(F.col("component") != F.col("pivot_component"))
        .select("node", "block")
        .distinct()
        .join(sketches, "node")
        .join(
            sketches.select("node", "signature").toDF("block", "pivot_signature"),
            "block",
        )
    )

    def estimate_similarity(signature_pairs: pa.Array) -> Columns:
        return [minhash.estimate(*np.hsplit(_unpack_signatures(signature_pairs), 2))]

    signature_pairs = F.concat("signature", "pivot_signature")
    probes = materialize_as_parquet(
        with_computed_columns(
            candidate_pairs, signature_pairs, estimate_similarity, "estimate double"
        )
        .groupBy("node", "bytes")
        .agg(F.max(F.struct("estimate", "block")).alias("best"))
        .filter(F.col("best.estimate") >= minhash.least_plausible)
        .select("node", "bytes", "best.block")
    )
    # Each pivot is a single-node block that is cheap to replicate, so its batches can be small.
    targets = (
        probes.select("block", "block", "block")
        .toDF("node", "block", "component")
        .distinct()
    )
    return _build_comparison_batches(probes, targets, TILE_BYTES // 8)


def _assign_to_candidate_blocks(
    members: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Assign each node to every block that contains a likely match from a larger component.

    A block holds nodes with the same largest bucket. When thousands of texts share a long passage
    but fall below the threshold, each is shuffled once per block rather than once per pair.
    """
    largest_bucket = F.max_by("bucket", F.struct("size", "bucket")).alias("home")
    nodes = materialize_as_parquet(
        members.groupBy("node", "component").agg(largest_bucket).join(sketches, "node")
    )
    component_sizes = nodes.groupBy("component").agg(F.count("*").alias("weight"))
    block_counts = nodes.groupBy("home").agg(
        block_count(F.sum("bytes"), TILE_BYTES).alias("blocks")
    )
    nodes = materialize_as_parquet(
        join_skew_aware(
            join_skew_aware(nodes, component_sizes, ["component"]),
            block_counts,
            ["home"],
        )
        .withColumn("block", F.xxhash64("home", hash_to_block("node", F.col("blocks"))))
        .drop("home", "blocks")
    )

    # A tile pairs a block of a bucket's members outside its largest component with a block of all
    # its members.
    members = members.drop("component").join(broadcast_if_small(nodes), "node")
    n_left_blocks = block_count("outsiders", TILE_SIGNATURES)
    n_right_blocks = block_count("size", TILE_SIGNATURES)
    left = members.filter(F.col("component") != F.col("largest")).select(
        "bucket",
        hash_to_block("node", n_left_blocks),
        explode_block_ids(n_right_blocks),
        F.lit(True),
        *nodes.columns
    )
    right = members.select(
        "bucket",
        explode_block_ids(n_left_blocks),
        hash_to_block("node", n_right_blocks),
        F.lit(False),
        *nodes.columns
    )
    tile_keys = ["bucket", "down", "across"]
    probes = map_groups(
        left.union(right).toDF(*tile_keys, "is_outsider", *nodes.columns),
        tile_keys,
        partial(_find_candidates_in_tiles, minhash),
        "node long, bytes long, block long",
        order=["is_outsider"],
    )
    return _build_comparison_batches(
        materialize_as_parquet(probes.distinct()),
        nodes.select("node", "block", "component"),
        TILE_BYTES,
    )


def _build_comparison_batches(
    probes: DataFrame, targets: DataFrame, batch_bytes: int
) -> DataFrame:
    """Hash each block's probe nodes into size-bounded batches and replicate its targets to each.

    In the result, `sitting` is the batch id within the block and `is_host` marks the targets.
    """
    batch_counts = probes.groupBy("block").agg(
        F.least(block_count(F.sum("bytes"), batch_bytes), F.count("*")).alias(
            "sittings"
        )
    )
    probe_rows = join_skew_aware(probes, batch_counts, ["block"]).select(
        "node",
        "block",
        hash_to_block("node", F.col("sittings")),
        F.lit(False),
        F.lit(0),
    )
    target_rows = join_skew_aware(targets, batch_counts, ["block"]).select(
        "node", "block", explode_block_ids(F.col("sittings")), F.lit(True), "component"
    )
    return materialize_as_parquet(
        probe_rows.union(target_rows).toDF(
            "node", "block", "sitting", "is_host", "component"
        )
    )


def _verify_candidates(
    seats: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    batched_texts = texts.join(broadcast_if_small(seats), "node")
    find_edges = partial(_find_verified_edges, minhash)
    return map_groups(
        batched_texts,
        ["block", "sitting"],
        find_edges,
        "node long, other long",
        ["is_host"],
    )


def _compute_sketches(minhash: MinHash, texts: pa.Array) -> Columns:
    shingles, bounds = minhash.shingle_sets(texts)
    minima = minhash.minima(shingles, bounds)
    signatures = minhash.signatures(minima)
    row_offsets = np.arange(len(bounds))
    return [
        np.diff(bounds),
        ragged.to_binary(signatures.ravel(), row_offsets * signatures.shape[1]),
        pa.LargeListArray.from_arrays(
            row_offsets * minhash.bands, minhash.band_keys(minima).ravel()
        ),
    ]


def _unpack_signatures(signatures: pa.Array) -> np.ndarray:
    return ragged.from_binary(signatures, "u8")[0].reshape(len(signatures), -1)


def _find_candidates_in_tiles(
    minhash: MinHash, tiles: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    """Compare signatures between the two sides of each tile.

    For each likely match, the node in the smaller component probes the other node's block.
    """
    columns = ("node", "bytes", "block", "component", "weight", "is_outsider")
    node, n_bytes, block, component, component_size, is_left = columns_to_numpy(
        tiles, *columns
    )
    signatures = _unpack_signatures(tiles["signature"])
    blocks, block_index = np.unique(block, return_inverse=True)
    rank = np.argsort(np.lexsort((component, component_size)))

    left_rows = np.flatnonzero(is_left)
    tile = ragged.parent_indices(bounds)[left_rows]
    pair_counts = ragged.segment_sums(~is_left, bounds)[tile]
    for chunk in ragged.slice_by_budget(pair_counts, 1 << 15):
        left = np.repeat(left_rows[chunk], pair_counts[chunk])
        right = ragged.concat_ranges(bounds[tile[chunk]], pair_counts[chunk])
        is_candidate = (
            minhash.estimate(signatures[left], signatures[right])
            >= minhash.least_plausible
        )
        pairs = np.stack([left, right])[
            :, is_candidate & (component[left] != component[right])
        ]
        probe, target = np.where(rank[pairs[0]] < rank[pairs[1]], pairs, pairs[::-1])
        probe_keys = np.unique(probe * len(blocks) + block_index[target])
        probe, target_block = divmod(probe_keys, len(blocks))
        yield node[probe], n_bytes[probe], blocks[target_block]


def _find_verified_edges(
    minhash: MinHash, seats: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    """Link each probe node to one similar target per component in its comparison batch."""
    node, is_target, component = columns_to_numpy(seats, "node", "is_host", "component")
    shingle_sets = []
    for chunk in iter_value_slices(seats["text"]):
        shingles, set_bounds = minhash.shingle_sets(seats["text"][chunk])
        shingle_sets += np.split(shingles, set_bounds[1:-1])

    probes, targets = [], []
    for start, stop in pairwise(bounds.tolist()):
        first_target = stop - int(is_target[start:stop].sum())
        target_sizes = np.array(
            [len(shingles) for shingles in shingle_sets[first_target:stop]]
        )
        target_shingles, codes = np.unique(
            np.concatenate(shingle_sets[first_target:stop]), return_inverse=True
        )
        target_starts = ragged.sizes_to_offsets(target_sizes)[:-1]
        for probe in range(start, first_target):
            indices = np.searchsorted(target_shingles, shingle_sets[probe], "right") - 1
            in_probe = np.zeros(len(target_shingles), np.int32)
            in_probe[indices[target_shingles[indices] == shingle_sets[probe]]] = 1
            intersection = np.add.reduceat(
                in_probe[codes], target_starts, dtype=np.int32
            )
            jaccard = intersection / (
                target_sizes + len(shingle_sets[probe]) - intersection
            )
            matches = first_target + np.flatnonzero(jaccard >= minhash.threshold)
            match_by_component = dict(
                zip(component[matches].tolist(), matches.tolist())
            )
            probes += [probe] * len(match_by_component)
            targets += match_by_component.values()
    yield node[probes], node[targets]
