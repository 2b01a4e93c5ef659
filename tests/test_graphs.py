"""Test graph operators against reference algorithms on long chains, hubs, cycles and meshes."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict
from itertools import pairwise

import pytest

from digzone.operators import drainage, systems
from digzone.operators.components import connected_components
from digzone.operators.routes import follow_chains, find_shortest_routes
from digzone.plans.network import pipe_flow_order
from tests.support.tables import assert_same_rows, rows, write_tables


@pytest.fixture(scope="module")
def links() -> list[tuple[int, int, float]]:
    """Return directed (source, destination, length) edges with randomized node IDs."""
    rng = random.Random(3)
    chain = list(pairwise(range(600)))
    hub = [(leaf, 300) for leaf in range(600, 900)]
    long_cycle = [
        *pairwise(range(900, 1000)),
        (999, 900),
        *((tail, tail - 1) for tail in range(1000, 1050)),
    ]
    tree = [
        (node, rng.randrange(max(1100, node - 9), node)) for node in range(1101, 1400)
    ]
    splits = [(rng.randrange(1100, 1400), rng.randrange(1100, 1400)) for _ in range(12)]
    ladder = [(node, node + step) for node in range(1400, 1420) for step in (1, 2)]
    edge_cases = [
        (1450, 1450),
        (1451, 1452),
        (1451, 1452),
        (1452, 1451),
        (1100, 20),
        (1421, 1399),
    ]
    ids = rng.sample(range(-(2**62), 2**62 - 1), 1500)
    edges = chain + hub + long_cycle + tree + splits + ladder + edge_cases
    return [(ids[a], ids[b], rng.choice([0.0, 0.5, 7.0, 100.0])) for a, b in edges]


def find_reachable_nodes(start_nodes, neighbours) -> set:
    visited = set(start_nodes)
    stack = list(start_nodes)
    while stack:
        unvisited = set(neighbours[stack.pop()]) - visited
        visited |= unvisited
        stack += unvisited
    return visited


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_are_independent_of_task_size(
    spark, links, edges_per_task
):
    graphs = {0: links, 1: links[::2]}
    expected = []
    for graph, graph_edges in graphs.items():
        neighbours = defaultdict(list)
        for a, b, _ in graph_edges:
            neighbours[a].append(b)
            neighbours[b].append(a)
        expected += [
            (graph, node, min(find_reachable_nodes([node], neighbours)))
            for node in neighbours
        ]
    edges = [
        (graph, a, b)
        for graph, graph_edges in graphs.items()
        for a, b, _ in graph_edges
    ]
    edges_df = spark.createDataFrame(edges, "graph int, a bigint, b bigint")
    assert_same_rows(rows(connected_components(edges_df, edges_per_task)), expected)


def test_follow_chains_finds_terminal_nodes_and_leaves_cycles_unresolved(spark):
    steps_df = spark.range(3000).selectExpr(
        "id AS node",
        "CASE id WHEN 9 THEN 0 WHEN 2999 THEN NULL ELSE id + 1 END AS next",
        "1L AS steps",
    )
    result_df = follow_chains(steps_df, summed=["steps"])
    resolved_df = result_df.filter("next IS NULL").select("node", "last", "steps")
    assert_same_rows(
        rows(resolved_df), [(node, 2999, 3000 - node) for node in range(10, 3000)]
    )
    assert result_df.count() == 3000


def test_shortest_routes_match_dijkstra(spark, links):
    targets = [links[index][1] for index in (100, 598, 950)] + [42]
    predecessors = defaultdict(list)
    for a, b, length in links:
        predecessors[b].append((a, length))

    def run_dijkstra(cost_fn) -> dict:
        best = {}
        heap = sorted((0, target, target) for target in targets)
        while heap:
            cost, target, node = heapq.heappop(heap)
            if node not in best:
                best[node] = (cost, target)
                for predecessor, length in predecessors[node]:
                    heapq.heappush(heap, (cost + cost_fn(length), target, predecessor))
        return best

    by_length = run_dijkstra(float)
    by_hops = run_dijkstra(lambda length: 1)
    result_df = find_shortest_routes(
        spark.createDataFrame(links, "node bigint, next bigint, cost double"),
        spark.createDataFrame(zip(targets), "node bigint"),
    )
    assert_same_rows(
        rows(result_df),
        [(node, float(by_length[node][0]), *by_hops[node]) for node in by_hops],
    )


def test_upstream_totals_equal_a_search_from_every_group(spark, links, monkeypatch):
    monkeypatch.setattr(drainage, "BUCKET_STEPS", 16)
    pipes = [*links, (None, links[5][0], 3.0), (links[7][1], None, 4.0)]
    incoming_pipes = defaultdict(list)
    for pipe_id, (_, end, _) in enumerate(pipes):
        incoming_pipes[end].append(pipe_id)
    predecessors = [
        [] if start is None else incoming_pipes[start] for start, _, _ in pipes
    ]

    rng = random.Random(4)
    groups = [
        rng.sample(range(len(pipes)), rng.choice([1, 1, 2, 5, 400])) for _ in range(150)
    ]
    groups += [[pipe_id] for pipe_id in range(len(pipes) - 8, len(pipes))]
    upstream = [
        find_reachable_nodes(group, predecessors) - set(group) for group in groups
    ]
    schema = "node bigint, next bigint, length double"
    group_rows = [
        (key, *pipes[pipe_id]) for key, group in enumerate(groups) for pipe_id in group
    ]
    result_df = drainage.upstream_totals(
        spark.createDataFrame(pipes, schema),
        spark.createDataFrame(group_rows, f"key int, {schema}"),
        ["key"],
    )
    expected = [
        (key, len(ids), sum(pipes[n][2] for n in ids))
        for key, ids in enumerate(upstream)
        if ids
    ]
    assert_same_rows(rows(result_df.filter("pipes != 0 OR length != 0")), expected)


def test_flow_stages_and_loops_equal_a_search_from_every_pipe(spark, links, tmp_path):
    rng = random.Random(5)
    mesh = [tuple(rng.choice([None, *range(70)]) for _ in "ab") for _ in range(110)]
    networks = {"sani": [link[:2] for link in links], "storm": mesh}
    expected = []
    for network, pipes in networks.items():
        incoming_pipes = defaultdict(list)
        for pipe_id, (_, end) in enumerate(pipes):
            incoming_pipes[end].append(pipe_id)
        predecessors = [
            [] if start is None else incoming_pipes[start] for start, _ in pipes
        ]
        upstream, stages = [
            find_reachable_nodes(ids, predecessors) for ids in predecessors
        ], {}
        for pipe_id in sorted(range(len(pipes)), key=lambda n: len(upstream[n] | {n})):
            cycle = {other for other in upstream[pipe_id] if pipe_id in upstream[other]}
            stages[pipe_id] = 1 + max(
                (stages[other] for other in upstream[pipe_id] - cycle), default=0
            )
            expected.append(
                (network, pipe_id, min(cycle, default=None), stages[pipe_id])
            )

    tables = {
        f"{network}_lines": [
            {
                "line_id": pipe_id,
                "upstream_structure_id": start,
                "downstream_structure_id": end,
            }
            for pipe_id, (start, end) in enumerate(pipes)
        ]
        for network, pipes in networks.items()
    }
    assert_same_rows(
        rows(pipe_flow_order(spark, write_tables(tmp_path, **tables))), expected
    )


def test_flow_order_limits_job_count_for_small_systems(
    spark, links, tmp_path, jobs_run
):
    test_flow_stages_and_loops_equal_a_search_from_every_pipe(spark, links, tmp_path)
    assert jobs_run() < 40


def test_flow_order_handles_systems_exceeding_task_size(
    spark, links, tmp_path, monkeypatch
):
    monkeypatch.setattr(systems, "ROWS_PER_SHARE", 25)
    test_flow_stages_and_loops_equal_a_search_from_every_pipe(spark, links, tmp_path)


def test_upstream_totals_limits_job_count_for_small_systems(
    spark, links, monkeypatch, jobs_run
):
    test_upstream_totals_equal_a_search_from_every_group(spark, links, monkeypatch)
    assert jobs_run() < 40


def test_upstream_totals_handles_systems_exceeding_task_size(spark, links, monkeypatch):
    monkeypatch.setattr(systems, "ROWS_PER_SHARE", 100)
    test_upstream_totals_equal_a_search_from_every_group(spark, links, monkeypatch)
