"""Connected components of a large sparse graph, computed by iterative partition-local edge contraction."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainshed.operators.skew import rebalance_by_key
from rainshed.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate number of edges a task contracts at a time, which bounds its memory usage.
EDGES_PER_BATCH = 2_000_000


def min_reachable_nodes(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node connected to each of the nodes 0 to n - 1, using in-memory union-find."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        src, dst = root[src], root[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return root


def _find_local_roots(
    edge_batches: list[pa.RecordBatch], pass_no: int
) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [
            batch[column].to_numpy()
            for column in ("node", "neighbour")
            for batch in edge_batches
        ]
    )
    nodes, positions = np.unique(endpoints, return_inverse=True)
    # All tasks rank nodes by the same hash. If ranked by id, a chain might shrink by only one node per pass.
    hashes = nodes.astype(np.uint64) + np.uint64(pass_no)
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(multiplier)
    order = np.argsort(hashes)
    ranks = np.argsort(order)[positions]
    roots = min_reachable_nodes(len(nodes), *np.split(ranks, 2))
    return pa.record_batch({"node": nodes[order], "root": nodes[order][roots]})


def _contract_edges(
    batches: Iterator[pa.RecordBatch], pass_no: int, step: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += batch.num_rows
        if n_edges >= step:
            yield _find_local_roots(buffer, pass_no)
            buffer, n_edges = [], 0
    if n_edges:
        yield _find_local_roots(buffer, pass_no)


def connected_components(
    edges: DataFrame, links_per_step: int = EDGES_PER_BATCH
) -> DataFrame:
    """Label each node of a bigint edge list (node, neighbour) with its ``component``, the id of one member node.

    In each pass, every task merges the nodes connected by the edges in its partition. A node seen by
    several tasks produces edges between its local roots, and these form the next, smaller graph. The first
    pass keeps the caller's partitioning, so better locality means fewer passes. The result is correct for
    any partitioning, so Spark can split a high-degree node's edges across tasks. Once at most
    ``links_per_step`` edges remain, a single task contracts them. Nodes that have converged skip that task.
    """
    parents: list[DataFrame] = []
    edges = edges.select("node", "neighbour")
    while True:
        contract = partial(_contract_edges, pass_no=len(parents), step=links_per_step)
        roots = materialize(edges.mapInArrow(contract, "node bigint, root bigint"))
        parents.append(
            roots.groupBy("node").agg(
                F.min("root").alias("component"), F.max("root").alias("rival")
            )
        )
        conflicts = parents[-1].where("component != rival")
        symmetric_edges = (
            "stack(2, root, component, component, root) AS (node, neighbour)"
        )
        edges = materialize(
            roots.join(conflicts, "node")
            .where("root != component")
            .selectExpr(symmetric_edges)
            .distinct()
        )
        if not (n_edges := edges.count()):
            break
        if n_edges <= links_per_step:
            remaining = edges.where("node < neighbour").coalesce(1)
            parents.append(
                materialize(
                    remaining.mapInArrow(contract, "node bigint, root bigint")
                ).toDF("node", "component")
            )
            break
        edges = rebalance_by_key(edges, "node")

    labels = parents.pop().select("node", "component")
    for level in reversed(parents):
        merged = level.join(
            labels.toDF("component", "merged_into"), "component", "left"
        )
        labels = merged.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels


def with_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``node`` id to each row. The result is materialized so that task retries cannot change the ids."""
    return materialize(df.withColumn("node", F.monotonically_increasing_id()))


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's ``component``. An isolated node forms its own component."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.select(
        *nodes.columns, F.coalesce("component", "node").alias("component")
    )
