"""Path resolution and connected components, in a number of passes logarithmic in the graph size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from piecework.operators.keyed import skew_safe_join
from piecework.sources.scratch import materialize, row_count

EDGES_PER_TASK = 200_000


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Return each node's terminal node (``end``) and the number of ``hops`` to reach it.

    ``edges`` has one ``node`` to ``next`` edge per node. Both results are null if the path enters a
    cycle. Pointer jumping doubles the distance covered on each pass. Distances to a terminal node
    have no gaps, so once a pass resolves no node, all remaining nodes are in or lead to a cycle.
    """
    paths = materialize(
        edges.select("node", "next", F.lit(1).cast("long").alias("hops"))
    )
    non_terminal_nodes = paths.select(
        F.col("node").alias("next"), F.lit(False).alias("ended")
    )
    paths = materialize(
        paths.join(non_terminal_nodes, "next", "left").fillna(True, subset=["ended"])
    )
    prev_unresolved_count = row_count(paths)
    while (
        0
        < (unresolved_count := paths.where(~F.col("ended")).count())
        < prev_unresolved_count
    ):
        prev_unresolved_count = unresolved_count
        unresolved = paths.where(~F.col("ended")).alias("walker")
        successors = paths.alias("ahead")
        extended_paths = unresolved.join(
            successors, F.col("walker.next") == F.col("ahead.node")
        ).select(
            "walker.node",
            "ahead.next",
            (F.col("walker.hops") + F.col("ahead.hops")).alias("hops"),
            "ahead.ended",
        )
        paths = materialize(paths.where("ended").unionByName(extended_paths))
    return paths.select(
        "node",
        F.when(F.col("ended"), F.col("next")).alias("end"),
        F.when(F.col("ended"), F.col("hops")).alias("hops"),
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with a representative of its ``component``, given edges ``a`` to ``b``.

    Each pass contracts the graph. Edges are range-partitioned into tasks of bounded size, each task
    collapses its local components to one representative each, and nodes seen by several tasks
    produce the edges for the next pass. A task sees all neighbours of its nodes and picks
    representatives at random, which removes a constant fraction of the nodes for any graph
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). When connected
    nodes sort close together, a single pass removes nearly all of them.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    contractions: list[DataFrame] = []
    edges = materialize(edges.select("a", "b").distinct())
    while (edge_count := row_count(edges)) or not contractions:
        num_partitions = max(1, math.ceil(2 * edge_count / edges_per_task))
        ranks = {
            f"{endpoint}_rank": F.xxhash64(F.lit(len(contractions)), endpoint)
            for endpoint in ("a", "b")
        }
        local_roots = (
            edges.union(edges.select("b", "a"))
            .repartitionByRange(num_partitions, "a", "b")
            .withColumns(ranks)
            .mapInPandas(
                _make_local_components_fn(), f"node {node_type}, root {node_type}"
            )
        )
        # Each task emits at most one root per node, regardless of the node's degree.
        min_root = F.min("root").over(Window.partitionBy("node"))
        roots = materialize(local_roots.withColumn("component", min_root).distinct())
        is_min_root = F.col("root") == F.col("component")
        contractions.append(roots.where(is_min_root).select("node", "component"))
        remaining_edges = roots.where(~is_min_root).select("root", "component")
        edges = materialize(remaining_edges.toDF("a", "b").distinct())
    components = contractions.pop()
    for contraction in reversed(contractions):
        merge_mapping = components.toDF("component", "merged_into")
        components = skew_safe_join(
            contraction, merge_mapping, ["component"], "left"
        ).select("node", F.coalesce("merged_into", "component").alias("component"))
    return components


def _make_local_components_fn() -> (
    Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]
):
    """Build the ``mapInPandas`` function that finds the connected components within a partition.

    The function is nested so that it is pickled by value and executors do not need this package.
    """

    def find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not (frames := list(batches)):
            return
        edges = pd.concat(frames)
        endpoints = np.concatenate([edges["a"], edges["b"]])
        rank_order = np.argsort(
            np.concatenate([edges["a_rank"], edges["b_rank"]]), kind="stable"
        )
        nodes = pd.Index(pd.unique(endpoints[rank_order]))
        a, b = np.split(nodes.get_indexer(endpoints), 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pd.DataFrame({"node": nodes, "root": nodes[root]})

    return find_local_roots
