"""Distributed connected components for graphs that may not fit on a single machine.

Following Kiveris et al. (2014), two steps alternate until the edges form stars. Each task contracts
its local edges, then pointer jumping redirects every edge to its target's smallest neighbour. Edges
are partitioned by their larger endpoint to avoid skew when many edges point to the same root.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from tallyworks.functions.columns import alias_columns
from tallyworks.workspace import Materializer

EDGE_SCHEMA = "node long, root long"

_EDGE_BATCH_SIZE = 1 << 20


def connected_components(
    input_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` has the same two columns and is treated as undirected.
    """
    edges = input_edges.select(
        *alias_columns(node=greatest("node", "root"), root=least("node", "root"))
    )
    while True:
        partitioned_edges = edges.repartition("node").sortWithinPartitions("node")
        edges = materialize(partitioned_edges.mapInArrow(_contract_edges, EDGE_SCHEMA))
        shortcuts = materialize(_find_shortcuts(edges))
        if shortcuts.isEmpty():
            return edges
        edges = edges.join(shortcuts, "root", "left").select(
            "node", coalesce("next", "root").alias("root")
        )


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node in ``range(num_nodes)``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def build_spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a minimal set of edges with the same connected components as the input edges."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[
        find_local_roots(len(nodes), indices[: len(left)], indices[len(left) :])
    ]
    return pa.record_batch(
        {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["node"], batch["root"]]))
        num_edges += len(batch)
        if num_edges >= _EDGE_BATCH_SIZE:
            yield build_spanning_forest(*np.hstack(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield build_spanning_forest(*np.hstack(buffer))


def _find_shortcuts(edges: DataFrame) -> DataFrame:
    """Find nodes with an outgoing edge and degree above one. A forest of stars has none.

    Each is returned as ``root``, with the smallest node it points to as ``next``.
    """
    endpoints = edges.selectExpr("stack(2, node, root, root, NULL) AS (root, next)")
    degrees = endpoints.groupBy("root").agg(
        *alias_columns(degree=count("*"), next=F.min("next"))
    )
    return degrees.filter("degree > 1 AND next IS NOT NULL").drop("degree")
