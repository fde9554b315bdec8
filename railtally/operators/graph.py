"""Graph algorithms as iterative joins. Edges have a `source`, `target` and optional `weight`.

Each loop truncates its lineage by materializing to the shared scratch directory, so losing an
executor recomputes at most a few steps.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.operators.frames import global_aggregate, union_all
from railtally.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    join_skew_aware,
)
from railtally.sources.scratch import materialize, materialize_step


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component` (the smallest node in it) and the `component_size`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each group is relabelled to the
    lowest-hashing of itself and its neighbours. Each step eliminates a constant fraction of the
    groups, so the step count is logarithmic in the node count, regardless of graph diameter.
    """
    # Rows with a node record its group membership. Rows with a null node are edges between groups.
    members = nodes.select(
        "node", F.col("node").alias("source"), F.col("node").alias("target")
    )
    forward_edges = edges.select("source", "target")
    state = materialize(
        union_all([members, forward_edges, forward_edges.toDF("target", "source")])
    )
    for step in count(1):
        if state.filter(F.col("node").isNull()).isEmpty():
            break
        hash_priority = F.struct(F.xxhash64("target", F.lit(step)), "target")
        labels = state.groupBy("source").agg(F.min(hash_priority)["target"])
        relabelled = join_skew_aware(
            state, labels.toDF("source", "new_source"), ["source"]
        )
        contracted = (
            join_skew_aware(relabelled, labels.toDF("target", "new_target"), ["target"])
            .select("node", "new_source", "new_target")
            .toDF("node", "source", "target")
            .filter(F.col("node").isNotNull() | (F.col("source") != F.col("target")))
        )
        state = materialize_step(contracted.distinct(), step)
    components = state.groupBy("source").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return join_skew_aware(state, components, ["source"]).select(
        "node", "component", "component_size"
    )


def shortest_paths(
    origins: DataFrame, edges: DataFrame, steps_at_once: int = 8
) -> DataFrame:
    """Find the minimum `cost` from each `origin` to each reachable `node`, breaking ties by `hops`.

    Runs Bellman-Ford for all origins together; weights must be positive. Paths are partitioned by
    origin, so several steps run without a shuffle if the edges are small enough to broadcast. A
    path that improves in step n must have n hops, which provides the convergence check.
    """
    start_nodes = origins.select("origin", F.col("origin").alias("node"))

    def make_edge(source: str, target: str, weight: Column, hops: int) -> Column:
        return F.struct(
            F.col(source).alias("node"),
            F.col(target).alias("target"),
            weight.cast("long").alias("weight"),
            F.lit(hops).alias("hop"),
        )

    # Zero-cost self-loops carry each existing path into the next step.
    forward_edge = make_edge("source", "target", F.col("weight"), 1)
    edges_with_loops = edges.select(
        F.inline(F.array(forward_edge, make_edge("target", "target", F.lit(0), 0)))
    )
    origin_loops = start_nodes.select(
        F.inline(F.array(make_edge("node", "node", F.lit(0), 0)))
    )
    transitions = broadcast_if_small(
        materialize(edges_with_loops.union(origin_loops).distinct())
    )

    cost = F.col("cost") + F.col("weight")
    hops = F.col("hops") + F.col("hop")
    candidate_path = F.struct(cost.alias("cost"), hops.alias("hops"))
    paths = start_nodes.withColumns({"cost": F.lit(0).cast("long"), "hops": F.lit(0)})
    for total_steps in count(steps_at_once, steps_at_once):
        paths = paths.repartition("origin")
        for _ in range(steps_at_once):
            paths = (
                paths.join(transitions, "node")
                .groupBy("origin", "target")
                .agg(F.min(candidate_path).alias("best"))
                .select("origin", F.col("target").alias("node"), "best.*")
            )
        paths = materialize(paths)
        if paths.filter(F.col("hops") == total_steps).isEmpty():
            return paths


def page_rank(
    edges: DataFrame, iterations: int, damping: float, steps_at_once: int = 5
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node` that has an edge.

    Runs at least one iteration from a uniform distribution. The score redistributed uniformly, by
    teleportation and by dangling nodes, is held by a virtual null node whose transitions are the
    average of all nodes'. Each iteration is then one join and sum, with no global aggregate.
    """
    endpoints = edges.select(F.col("source"), "weight").union(
        edges.select("target", F.lit(None))
    )
    nodes = endpoints.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    node_count = global_aggregate(nodes, F.count("*"))

    edge_transitions = edges.join(nodes, "source").select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )
    teleport_transitions = nodes.select(
        "source",
        F.when(F.col("outgoing").isNull(), 1.0).otherwise(1 - damping).alias("share"),
    )
    node_transitions = union_all([edge_transitions, teleport_transitions])
    incoming_shares = node_transitions.groupBy("target").agg(
        F.sum("share").alias("share")
    )
    virtual_transitions = incoming_shares.withColumn(
        "share", F.col("share") / node_count
    )
    transitions = materialize(union_all([node_transitions, virtual_transitions]))

    # The virtual node starts with the entire score, so its transitions are the first iteration.
    scores = (
        transitions.filter(F.col("source").isNull())
        .select("target", "share")
        .toDF("source", "score")
    )
    transitions = broadcast_if_small(transitions)
    for iteration in range(2, iterations + 1):
        scores = (
            join_null_safe(scores, transitions, ["source"])
            .groupBy(F.col("target").alias("source"))
            .agg(F.sum(F.col("score") * F.col("share")).alias("score"))
        )
        if iteration % steps_at_once == 0 or iteration == iterations:
            scores = materialize(scores)

    uniform_share = (
        global_aggregate(scores.filter(F.col("source").isNull()), F.sum("score"))
        / node_count
    )
    return nodes.join(scores, "source", "left").select(
        F.col("source").alias("node"),
        (F.zeroifnull("score") + uniform_share).alias("score"),
    )


def with_roots(forest: DataFrame) -> DataFrame:
    """Add the `root` of each `node` and its `depth`, the sum of `steps` on the path to the root.

    A root has a null `parent`. Internal nodes are resolved by pointer jumping, so the iteration
    count is logarithmic in the depth. Leaves are excluded from the loop and joined at the end.
    """
    is_root = F.col("parent").isNull()
    parents = forest.filter(~is_root).select(F.col("parent").alias("node")).distinct()
    pointers = materialize(
        forest.join(parents, "node", "left_semi").select(
            "node",
            F.coalesce("parent", "node").alias("ancestor"),
            F.when(is_root, 0).otherwise(F.col("steps")).alias("distance"),
            is_root.alias("settled"),
        )
    )
    for step in count(1):
        unresolved = pointers.filter(~F.col("settled"))
        if unresolved.isEmpty():
            break
        ancestor_pointers = pointers.toDF(
            "ancestor", "next_ancestor", "further", "next_settled"
        )
        updated = unresolved.join(ancestor_pointers, "ancestor").select(
            "node",
            "next_ancestor",
            F.col("distance") + F.col("further"),
            "next_settled",
        )
        pointers = materialize_step(
            pointers.filter("settled").union(updated).hint("rebalance"), step
        )
    parent_roots = pointers.drop("settled").toDF("parent", "root", "distance")
    children = forest.filter(~is_root).join(parent_roots, "parent")
    return union_all(
        [
            forest.filter(is_root).withColumns(
                {"root": F.col("node"), "depth": F.lit(0)}
            ),
            children.withColumn("depth", F.col("steps") + F.col("distance")).drop(
                "distance"
            ),
        ]
    )
