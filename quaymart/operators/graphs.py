"""Iterative graph algorithms on DataFrames of edges `(src, dst)`.

Each iteration is materialized to shared storage, which truncates lineage and lets a job survive
executor loss, and is deleted once it is no longer needed.

A node's neighbours are only aggregated or joined, never collected into a list, so a high-degree
node is spread over many tasks. Inputs are scanned more than once, so they should be
materialized.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymart.operators.lookups import prepare_for_skew_join
from quaymart.operators.sets import repartition_without_coalescing, union_all
from quaymart.sources.scratch import discard, materialize, materialize_with_metrics

# Breadth-first search compacts its layers into one table once it has this many.
_ITERATIONS_PER_CLEANUP = 8

# A node's outgoing edges are split into chunks of about this size, so that each fits in one task.
EDGE_CHUNK_SIZE = 100_000


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Find each `node`'s root by following `parent` links until the parent is null or missing (`dangling`).

    Returns `node`, `root`, `depth` and `dangling`; the last three are null if the path leads to a cycle.
    Pointer jumping doubles the distance covered in each iteration, so a chain of a million links takes twenty.
    """
    with_parent = parent_links.join(
        parent_links.selectExpr("node AS parent", "node AS found"), "parent", "left"
    )
    paths = materialize(
        with_parent.selectExpr(
            "node",
            "coalesce(found, node) AS root",
            "nvl2(found, 1L, 0L) AS depth",
            "nvl2(found, NULL, parent IS NOT NULL) AS dangling",
        )
    )
    is_resolved = F.isnotnull("dangling")
    checkpoints = [paths]
    resolved = [paths.filter(is_resolved)]
    while True:
        targets = union_all([*resolved, paths.filter(~is_resolved)])
        unresolved = paths.filter(~is_resolved).selectExpr(
            "node AS walker", "root AS node", "depth AS walked"
        )
        paths, metrics = materialize_with_metrics(
            unresolved.join(targets, "node").selectExpr(
                "walker AS node", "root", "walked + depth AS depth", "dangling"
            ),
            arrived=F.count("dangling"),
            walking=F.count("*"),
        )
        checkpoints.append(paths)
        resolved.append(paths.filter(is_resolved))
        # Depths are contiguous: if this iteration resolved no nodes, no later one will.
        if metrics["arrived"] in (0, metrics["walking"]):
            roots = materialize(
                union_all([*resolved, paths.filter(~is_resolved).select("node")])
            )
            discard(*checkpoints)
            return roots


def find_nearest_source(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from every `node` in `sources`, one iteration per hop.

    Returns each reachable node with its shortest `distance` and the smallest `source` at that distance.
    """
    layers = [
        materialize(sources.selectExpr("node", "0 AS distance", "node AS source"))
    ]
    for distance in count(1):
        frontier = (
            layers[-1]
            .filter(F.col("distance") == distance - 1)
            .withColumnRenamed("node", "src")
        )
        next_frontier = (
            edges.join(frontier, "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.lit(distance).alias("distance"), F.min("source").alias("source"))
            .join(union_all(layers), "node", "left_anti")
        )
        layer, metrics = materialize_with_metrics(next_frontier, nodes=F.count("*"))
        layers.append(layer)
        if not metrics["nodes"]:
            return union_all(layers)
        if len(layers) == _ITERATIONS_PER_CLEANUP:
            old_layers = layers
            layers = [materialize(union_all(layers))]
            discard(*old_layers)


def page_rank(
    edges: DataFrame,
    damping: float,
    iterations: int,
    bundle_size: int = EDGE_CHUNK_SIZE,
) -> DataFrame:
    """Compute each `node`'s PageRank `score` over edges with a `weight`, for a fixed number of iterations.

    Scores start uniform and always sum to 1: a node without outgoing edges distributes its score to all nodes equally.
    The edges are shuffled once and cached. Each iteration shuffles only the scores, replicated to each edge chunk.
    """
    num_chunks = F.ceil(F.count("*") / bundle_size).alias("bundles")
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("given"), num_chunks)
    transitions = edges.join(prepare_for_skew_join(out_weights), "src").selectExpr(
        "src",
        "pmod(xxhash64(dst), bundles) AS bundle",
        "dst",
        f"weight / given * {damping}d AS share",
    )
    nodes = (
        edges.selectExpr("explode(array(src, dst)) AS src")
        .distinct()
        .join(out_weights, "src", "left")
    )
    # A zero-weight self-loop retains each node and its chunk count, even if it has no incoming edges.
    self_loops = nodes.selectExpr(
        "src",
        "0L AS bundle",
        "src AS dst",
        "0d AS share",
        "coalesce(bundles, 1) AS bundles",
    )
    graph, graph_metrics = materialize_with_metrics(
        union_all([transitions, self_loops]), nodes=F.count("bundles")
    )
    chunks = (
        repartition_without_coalescing(graph, "src", "bundle")
        .sortWithinPartitions("src", "bundle")
        .persist()
    )
    node_count = max(graph_metrics["nodes"], 1)

    contribs = materialize(
        graph.filter(F.isnotnull("bundles")).selectExpr(
            "dst", "0d AS received", "bundles"
        )
    )
    base_score = 1 / node_count
    for _ in range(iterations):
        replicated = contribs.selectExpr(
            "dst AS src", "explode(sequence(0L, bundles - 1)) AS bundle", "received"
        )
        contrib_sum = F.sum(F.col("share") * (F.col("received") + base_score)).alias(
            "received"
        )
        next_contribs = (
            chunks.join(replicated, ["src", "bundle"])
            .groupBy("dst")
            .agg(contrib_sum, F.max("bundles").alias("bundles"))
        )
        previous_contribs = contribs
        contribs, metrics = materialize_with_metrics(
            next_contribs, received=F.expr("coalesce(sum(received), 0d)")
        )
        discard(previous_contribs)
        # Redistribute uniformly any score that was not propagated along an edge.
        base_score = (1 - metrics["received"]) / node_count
    chunks.unpersist()
    discard(graph)
    return contribs.select(
        F.col("dst").alias("node"), (F.col("received") + base_score).alias("score")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has a neighbour with its connected `component`, treating edges as undirected.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): every node merges into the node with the lowest hash among itself and its neighbours.
    The graph shrinks by a constant factor per iteration, regardless of its diameter.
    """
    contractions, checkpoints = [], []
    while True:
        canonical_edges = edges.filter("src != dst").selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        edges, metrics = materialize_with_metrics(
            canonical_edges.distinct(), edges=F.count("*")
        )
        discard(*checkpoints)
        checkpoints = [edges]
        if not metrics["edges"]:
            break
        contractions.append(
            materialize(_min_neighbour_labels(edges, salt=len(contractions)))
        )
        for endpoint in ("src", "dst"):
            edges = _relabel(edges, endpoint, contractions[-1])

    # Propagate labels from the smallest graph back to the largest to keep each join as small as possible.
    labels = edges.selectExpr("src AS node", "dst AS label")
    for contraction in reversed(contractions):
        labels = _relabel(contraction, "label", labels)
    components = materialize(labels.withColumnRenamed("label", "component"))
    discard(*checkpoints, *contractions)
    return components


def _min_neighbour_labels(edges: DataFrame, salt: int) -> DataFrame:
    endpoints = (
        f"struct(xxhash64({salt}, {endpoint}) AS draw, {endpoint} AS label)"
        for endpoint in ("src", "dst")
    )
    candidates = edges.selectExpr(
        "explode(array(src, dst)) AS node", f"least({', '.join(endpoints)}) AS offer"
    )
    return candidates.groupBy("node").agg(F.expr("min(offer).label AS label"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping = labels.selectExpr(f"node AS {column}", "label AS new_label")
    return (
        df.join(mapping, column, "left")
        .withColumn(column, F.coalesce("new_label", column))
        .drop("new_label")
    )
