"""Test pipe closure impact against a graph traversal with the closed pipe removed."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from digzone.operators import systems
from digzone.plans.network import pipe_closure_impact
from tests.support.parallel import run_cases_concurrently
from tests.support.tables import assert_same_rows, read_table, rows, write_tables

OUTLETS = {"sani": "Treatment Plant", "storm": "Outfall"}


def find_draining_nodes(
    pipes: dict[int, tuple], outlets: set[int], closed_id: int | None = None
) -> set[int]:
    predecessors = defaultdict(set)
    for line_id, (start, end) in pipes.items():
        if line_id != closed_id and None not in (start, end):
            predecessors[end].add(start)
    visited, stack = set(outlets), list(outlets)
    while stack:
        unvisited = predecessors[stack.pop()] - visited
        visited |= unvisited
        stack += unvisited
    return visited


def brute_force_closures(input_dir: str) -> list[tuple]:
    expected = []
    for network, outlet_type in OUTLETS.items():
        types = {
            row["structure_id"]: (row["structure_type"] or "").rstrip(" ")
            for row in read_table(input_dir, f"{network}_structures")
        }
        pipes = {
            row["line_id"]: (
                row["upstream_structure_id"],
                row["downstream_structure_id"],
            )
            for row in read_table(input_dir, f"{network}_lines")
        }
        outlets = {node for node in types if types[node] == outlet_type}
        baseline = find_draining_nodes(pipes, outlets)
        for line_id, (start, end) in pipes.items():
            cut_off = (
                baseline - find_draining_nodes(pipes, outlets, line_id)
            ) & types.keys()
            expected.append(
                (network, line_id, start is not None and end in baseline, len(cut_off))
            )
    return expected


def generate_complex_network_tables() -> dict[str, list[dict]]:
    """Generate a deep sanitary network with nested bypasses, and many small storm meshes."""
    rng = random.Random(8)
    trunk = [(node + 1, node) for node in range(150)]
    bypasses = [
        (40, 200),
        *pairwise(range(200, 230)),
        (229, 20),
        (210, 12),
        (100, 97),
        (60, 70),
    ]
    hub = [(leaf, 75) for leaf in range(300, 400)]
    branch = [
        (node, rng.randrange(max(400, node - 5), node)) for node in range(401, 500)
    ]
    splits = [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(15)]
    special = [
        (400, 130),
        (120, 119),
        (5, 5),
        (0, 9),
        (None, 3),
        (3, None),
        (80, 600),
        (600, 601),
    ]
    meshes = [
        (offset + rng.randrange(20), offset + rng.randrange(20))
        for offset in range(0, 600, 20)
        for _ in range(rng.choice([25, 32, 45]))
    ]
    networks = {
        "sani": (
            trunk + bypasses + hub + branch + splits + special,
            {0: "Treatment Plant  "},
        ),
        "storm": (
            meshes,
            dict.fromkeys([*range(0, 600, 20), *range(1, 600, 60)], "Outfall"),
        ),
    }
    tables = {}
    for network, (edges, outlets) in networks.items():
        types = {30: "treatment plant", 31: " Outfall", 32: None} | outlets
        tables[f"{network}_structures"] = [
            {"structure_id": node, "structure_type": types.get(node, "Manhole")}
            for node in range(650)
            if node % 7 != 6
        ]
        tables[f"{network}_lines"] = [
            {
                "line_id": line_id,
                "upstream_structure_id": start,
                "downstream_structure_id": end,
            }
            for line_id, (start, end) in enumerate(edges)
        ]
    return tables


@pytest.mark.parametrize("district", ["tangled", "empty", "town"])
def test_closure_impact_matches_brute_force(spark, request, tmp_path, town, district):
    def check(district: str) -> None:
        tables = generate_complex_network_tables() if district == "tangled" else {}
        input_dir = (
            town if district == "town" else write_tables(tmp_path / district, **tables)
        )
        assert_same_rows(
            rows(pipe_closure_impact(spark, input_dir)), brute_force_closures(input_dir)
        )

    run_cases_concurrently(request, check)


def test_small_complex_systems_run_few_spark_jobs(spark, tmp_path, jobs_run):
    input_dir = write_tables(tmp_path, **generate_complex_network_tables())
    assert_same_rows(
        rows(pipe_closure_impact(spark, input_dir)), brute_force_closures(input_dir)
    )
    assert jobs_run() < 40


def test_closure_impact_for_systems_exceeding_task_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(systems, "ROWS_PER_SHARE", 60)
    input_dir = write_tables(tmp_path, **generate_complex_network_tables())
    assert_same_rows(
        rows(pipe_closure_impact(spark, input_dir)), brute_force_closures(input_dir)
    )
