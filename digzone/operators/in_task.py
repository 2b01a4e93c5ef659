"""The local step of connected components, run within one task on a partition of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the smallest node ID in its connected component within the partition."""
    batches = list(batches)
    if not batches:
        return
    graph_ids, src, dst = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    for graph_id in np.unique(graph_ids):
        endpoints = np.concatenate(
            [src[graph_ids == graph_id], dst[graph_ids == graph_id]]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        labels = nodes[least_connected(len(nodes), *np.split(node_indices, 2))]
        yield pa.record_batch(
            {"graph": np.full(len(nodes), graph_id), "node": nodes, "label": labels}
        )


def least_connected(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, by union-find with path compression."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root
