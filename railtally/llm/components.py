"""Connected components of large, low-diameter graphs, such as near-duplicate graphs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.llm.tasks import Columns, columns_to_numpy, map_batches
from railtally.operators.joins import join_skew_aware
from railtally.sources.scratch import materialize_as_parquet

MAX_EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges_df: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of an edge list (two long columns) with its `component`, a member node ID.

    Randomised contraction merges every node into the lowest-hashing node among itself and its
    neighbours, which removes a constant fraction of the nodes per iteration. Once at most
    `task_links` edges remain, a single task runs union-find to avoid a long tail of iterations.
    """
    edges_df, contractions = materialize_as_parquet(edges_df.toDF("node", "other")), []
    while edges_df.count() > task_links:
        endpoints_df = edges_df.select(
            F.explode(F.array("node", "other")).alias("end"), "node", "other"
        )
        candidates = [
            F.struct(
                F.xxhash64(endpoint, F.lit(len(contractions))).alias("luck"),
                F.col(endpoint).alias("leader"),
            )
            for endpoint in edges_df.columns
        ]
        leaders_df = materialize_as_parquet(
            endpoints_df.groupBy("end").agg(
                F.min(F.least(*candidates))["leader"].alias("leader")
            )
        )
        contractions.append(leaders_df)
        for endpoint in ("node", "other"):
            edges_df = join_skew_aware(
                edges_df, leaders_df.toDF(endpoint, f"new_{endpoint}"), [endpoint]
            )
        contracted_df = edges_df.select("new_node", "new_other").toDF("node", "other")
        edges_df = materialize_as_parquet(
            contracted_df.filter(F.col("node") != F.col("other")).distinct()
        )

    labels_df = map_batches(
        edges_df.coalesce(1), _run_union_find, "node long, component long"
    )
    for leaders_df in reversed(contractions):
        labels_df = with_component(leaders_df.toDF("member", "node"), labels_df)
        labels_df = labels_df.select(F.col("member").alias("node"), "component")
    return materialize_as_parquet(labels_df)


def with_component(df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`, defaulting to the node's own ID if unlabelled."""
    labelled_df = df.join(labels_df, "node", "left")
    return labelled_df.withColumn("component", F.coalesce("component", "node"))


def _run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Run vectorised union-find on all edges: link roots to smaller roots, then compress paths."""
    edge_batches = [
        np.stack(columns_to_numpy(batch, "node", "other")) for batch in batches
    ]
    if not edge_batches:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_batches, axis=1).ravel(), return_inverse=True
    )
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    yield nodes, nodes[parent]
