"""Distributed connected components for graphs too large for a single machine.

Edges are rewired by alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014) until every node points directly to the minimum node in its component. Between steps, each task
contracts the edges in its own partition, which eliminates most of the iterations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from covercast.functions.columns import explode_records
from covercast.operators.salting import with_group_minimum
from covercast.sources.storage import stage

EDGE_SCHEMA = "node long, root long"
CONTRACTION_BATCH_SIZE = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node in its component, returned as ``root``.

    Input edges must satisfy ``node > root``. The minimum node itself gets no output row.
    """
    node, root = col("node"), col("root")
    edges_df = _contract_edges(edges_df)
    while not _is_star_forest(edges_df):
        neighbours_df = with_group_minimum(
            _symmetrize_edges(edges_df), "node", "root", "least"
        ).filter(root > node)
        large_star_df = _select_edges(neighbours_df, root, least("least", node))
        small_star_df = with_group_minimum(large_star_df, "node", "root", "least")
        edges_df = _contract_edges(
            _select_edges(
                small_star_df,
                when(root == col("least"), node).otherwise(root),
                col("least"),
            )
        )
    return edges_df


def build_spanning_edges(
    edge_batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Yield edges that preserve the input's connectivity, at most one per node for each million input edges."""
    buffer, num_edges = [], 0
    for batch in edge_batches:
        buffer.append(np.stack(batch))
        num_edges += len(batch[0])
        if num_edges >= CONTRACTION_BATCH_SIZE:
            yield _build_star_edges(np.hstack(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "root": nodes[roots[has_parent]]}
    )


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return build_spanning_edges(
            (batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches
        )

    return stage(edges_df.distinct().mapInArrow(contract_partition, EDGE_SCHEMA))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.min("root").alias("least"), count("*").alias("links"))
    )
    return node_stats_df.filter(
        (col("least") < col("node")) & (col("links") > 1)
    ).isEmpty()


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    node, root = col("node"), col("root")
    return edges_df.select(
        explode_records([{"node": node, "root": root}, {"node": root, "root": node}])
    )


def _select_edges(df: DataFrame, node: Column, root: Column) -> DataFrame:
    return df.select(node.alias("node"), root.alias("root"))
