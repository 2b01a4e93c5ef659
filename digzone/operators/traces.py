"""Network tracing algorithms that run within one task, on a bounded partition of whole systems."""

from __future__ import annotations

import sys
from bisect import bisect
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Computes a result from a partition's rows, the node indices of both endpoints, and the node count.
Trace = Callable[[pa.Table, np.ndarray, np.ndarray, int], pa.Table]


def trace_share(
    trace: Trace, columns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index a partition's nodes from 0 and run ``trace``. Each null endpoint is a distinct node."""
    batches = list(batches)
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    ids = pa.chunked_array(rows["a"].chunks + rows["b"].chunks)
    null_keys = np.where(ids.is_null().to_numpy(), np.arange(len(ids)), -1)
    keys = np.stack(
        [ids.fill_null(0).to_numpy(), np.tile(rows["graph"].to_numpy(), 2), null_keys]
    )
    order = np.lexsort(keys)
    node_indices = np.zeros(len(ids), np.int64)
    node_indices[order[1:]] = (
        (keys[:, order[1:]] != keys[:, order[:-1]]).any(axis=0).cumsum()
    )
    yield from trace(rows, *np.split(node_indices, 2), node_indices.max() + 1).select(
        columns
    ).to_batches()


def cut_offs(rows: pa.Table, a: np.ndarray, b: np.ndarray, count: int) -> pa.Table:
    """Compute whether each pipe reaches an outlet, and the total weight its removal disconnects.

    Each pipe is modelled as a node between its endpoints, and disconnects the nodes it dominates.
    """
    is_pipe = rows["is_pipe"].to_numpy()
    outlets = a[rows["is_outlet"].fill_null(False).to_numpy()]
    root = count + is_pipe.sum()
    pipe_nodes = np.arange(count, root)
    src = np.concatenate([np.full(len(outlets), root), b[is_pipe], pipe_nodes])
    dst = np.concatenate([outlets, pipe_nodes, a[is_pipe]])
    preorder, parent, _ = _depth_first_search(root + 1, src, dst, [root])

    weights = np.zeros(root + 1, np.int64)
    weights[a[~is_pipe]] = rows["weight"].fill_null(0).to_numpy()[~is_pipe]
    totals = weights[np.argsort(preorder)[-len(parent) :]].tolist()
    is_reachable = preorder[src] >= 0
    idom = _find_immediate_dominators(
        parent, preorder[src[is_reachable]], preorder[dst[is_reachable]]
    )
    for node in range(len(parent) - 1, 0, -1):
        totals[idom[node]] += totals[node]
    reaches_outlet = (preorder[pipe_nodes] >= 0) & rows["a"].is_valid().to_numpy()[
        is_pipe
    ]
    return (
        rows.filter(is_pipe)
        .append_column("reaches_outlet", pa.array(reaches_outlet))
        .append_column(
            "cut_off", pa.array(np.array(totals)[preorder[pipe_nodes]] * reaches_outlet)
        )
    )


def stages(rows: pa.Table, a: np.ndarray, b: np.ndarray, count: int) -> pa.Table:
    """Assign each pipe a ``loop_id`` and a ``flow_stage``.

    One downstream and one upstream DFS find the strongly connected components in topological order
    (Kosaraju-Sharir algorithm).
    """
    preorder, _, subtree_end = _depth_first_search(count, a, b, range(count))
    reverse_postorder = np.lexsort([preorder, -np.array(subtree_end)[preorder]])
    preorder, parent, _ = _depth_first_search(count, b, a, reverse_postorder.tolist())
    scc = (np.cumsum(np.array(parent) < 0) - 1)[preorder]
    src_scc, dst_scc = scc[a], scc[b]

    in_cycle = src_scc == dst_scc
    loop_ids = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(loop_ids, src_scc[in_cycle], rows["line_id"].to_numpy()[in_cycle])
    # A pipe that leaves a loop comes after the loop's own stage.
    weights = 1 + (np.isin(src_scc, src_scc[in_cycle]) & ~in_cycle)
    depth = [0] * count
    for src, dst, weight in zip(
        *np.stack([src_scc, dst_scc, weights])[:, np.argsort(src_scc)].tolist()
    ):
        if src != dst:
            depth[dst] = max(depth[dst], depth[src] + weight)
    rows = rows.append_column("loop_id", pa.array(loop_ids[src_scc], mask=~in_cycle))
    return rows.append_column(
        "flow_stage", pa.array(np.array(depth)[src_scc] + weights, pa.int32())
    )


def upstream_sums(rows: pa.Table, a: np.ndarray, b: np.ndarray, count: int) -> pa.Table:
    """Compute the count and total length of the pipes upstream of each ``group``.

    Pipes are the rows whose ``group`` is null.
    """
    is_pipe = rows["group"].is_null().to_numpy()
    # No root reaches a later one, so in reverse order they span the partition with the fewest trees.
    preorder, parent, _ = _depth_first_search(
        count, b[is_pipe], a[is_pipe], range(count)
    )
    roots = np.argsort(preorder)[np.array(parent) < 0]
    preorder, _, subtree_end = _depth_first_search(
        count, b[is_pipe], a[is_pipe], roots[::-1].tolist()
    )
    a, b = preorder[a], preorder[b]
    exits_subtree = is_pipe & ((a < b) | (a >= np.array(subtree_end)[b]))
    non_tree_adjacency = _build_adjacency(count, b[exits_subtree], a[exits_subtree])

    lengths = np.array(
        [int(length or 0) for length in rows["length"].to_pylist()], object
    )
    is_counted = is_pipe & rows["length"].is_valid().to_numpy()
    pipe_offsets, inflow_lengths = _build_adjacency(
        count, b[is_counted], lengths[is_counted]
    )
    length_prefix_sums = [0, *accumulate(inflow_lengths)]

    keys = rows.select(["group"]).filter(~is_pipe).flatten()
    indexed_keys = keys.append_column("row", pa.array(np.flatnonzero(~is_pipe)))
    groups = (
        indexed_keys.group_by(keys.column_names)
        .aggregate([("row", "list")])["row_list"]
        .to_pylist()
    )
    a, b, pipe_counts, total_lengths = a.tolist(), b.tolist(), [], []
    for members in groups:
        bounds = _find_upstream_intervals(
            {a[row] for row in members}, subtree_end, *non_tree_adjacency
        )
        excluded_lengths = [
            lengths[row] for row in members if bisect(bounds, b[row]) % 2
        ]
        signed_offsets = [
            (pipe_offsets[bound], i % 2 * 2 - 1) for i, bound in enumerate(bounds)
        ]
        pipe_counts.append(
            sum(sign * offset for offset, sign in signed_offsets)
            - len(excluded_lengths)
        )
        total_lengths.append(
            sum(sign * length_prefix_sums[offset] for offset, sign in signed_offsets)
            - sum(excluded_lengths)
        )
    return pa.table(
        {
            "group": rows["group"].take(
                np.array([members[0] for members in groups], np.int64)
            ),
            "pipes": pa.array(pipe_counts, pa.int64()),
            "length": pa.array(total_lengths, rows["length"].type),
        }
    )


def _find_upstream_intervals(
    seeds: set[int], subtree_end: list[int], offsets: list[int], sources: list[int]
) -> list[int]:
    """Return the sorted bounds of the disjoint preorder intervals that drain to ``seeds``."""
    visited = set(seeds)
    stack = list(seeds)
    skip_to = {}
    while stack:
        node = stack.pop()
        edge = offsets[node]
        edge_end = offsets[subtree_end[node]]
        while edge < edge_end:
            if sources[edge] not in visited:
                visited.add(sources[edge])
                stack.append(sources[edge])
            next_edge = skip_to.get(edge, edge + 1)
            skip_to[edge], edge = max(next_edge, edge_end), next_edge
    bounds = []
    for node in sorted(visited):
        if not bounds or node >= bounds[-1]:
            bounds += [node, subtree_end[node]]
    return bounds


def _build_adjacency(
    count: int, src: np.ndarray, dst: np.ndarray
) -> tuple[list[int], list[int]]:
    """Build a CSR adjacency list: each node's edge offset, and ``dst`` sorted by source node."""
    offsets = np.concatenate([[0], np.bincount(src, minlength=count).cumsum()])
    return offsets.tolist(), dst[np.argsort(src)].tolist()


def _depth_first_search(
    count: int, src: np.ndarray, dst: np.ndarray, roots: Iterable[int]
) -> tuple[np.ndarray, list[int], list[int]]:
    """Run a depth-first search from ``roots`` and return ``(preorder, parent, subtree_end)``.

    ``preorder`` holds each node's preorder index, or -1 if it is unreachable. The other two map each
    preorder index to that of its parent (-1 for a root) and to the exclusive end of its subtree.
    """
    offsets, successors = _build_adjacency(count, src, dst)
    preorder, parent = [-1] * count, []
    for root in roots:
        stack = [(root, -1)]
        while stack:
            node, parent_index = stack.pop()
            if preorder[node] < 0:
                preorder[node] = index = len(parent)
                parent.append(parent_index)
                stack += [
                    (successor, index)
                    for successor in successors[offsets[node] : offsets[node + 1]]
                ]
    subtree_end = list(range(1, len(parent) + 1))
    for index in reversed(range(len(parent))):
        if (parent_index := parent[index]) >= 0 and subtree_end[
            parent_index
        ] < subtree_end[index]:
            subtree_end[parent_index] = subtree_end[index]
    return np.array(preorder), parent, subtree_end


def _find_immediate_dominators(
    parent: list[int], src: np.ndarray, dst: np.ndarray
) -> list[int]:
    """Return each node's immediate dominator, by preorder index (Lengauer and Tarjan, 1979)."""
    count = len(parent)
    offsets, predecessors = _build_adjacency(count, dst, src)
    semi = list(range(count))
    label = list(range(count))
    ancestor = parent.copy()
    idom, buckets = parent.copy(), {}

    def find_min_semi_node(node: int, first_linked: int) -> int:
        path, current = [], node
        while ancestor[current] >= first_linked:
            path.append(current)
            current = ancestor[current]
        for descendant in reversed(path):
            if semi[label[ancestor[descendant]]] < semi[label[descendant]]:
                label[descendant] = label[ancestor[descendant]]
            ancestor[descendant] = ancestor[current]
        return label[node]

    for node in range(count - 1, -1, -1):
        for descendant in buckets.pop(node, ()):
            min_semi_node = find_min_semi_node(descendant, node + 1)
            idom[descendant] = min_semi_node if semi[min_semi_node] < node else node
        for predecessor in predecessors[offsets[node] : offsets[node + 1]]:
            candidate = (
                predecessor
                if predecessor <= node
                else semi[find_min_semi_node(predecessor, node + 1)]
            )
            semi[node] = min(semi[node], candidate)
        if semi[node] < parent[node]:
            buckets.setdefault(semi[node], []).append(node)
    for node in range(1, count):
        if idom[node] != semi[node]:
            idom[node] = idom[idom[node]]
    return idom
