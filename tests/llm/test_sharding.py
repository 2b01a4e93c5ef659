from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import pytest

from digzone.llm.reports import document_shards
from digzone.llm.rows import read_table
from digzone.llm.sharding import Placement, assign_shards, plan_placements
from tests.llm.corpus import (
    as_multiset,
    make_df,
    edge_case_documents,
    collect_records,
    with_conflicting_columns,
)


def make_documents(spark, count: int):
    return spark.range(count).selectExpr("id AS doc_id", "string(id) AS text")


def shards_by_id(df) -> dict[int, int]:
    return {row["doc_id"]: row["shard"] for row in collect_records(df)}


def assert_balanced_and_contiguous(rows: list[dict], num_shards: int) -> None:
    counts = Counter(row["shard"] for row in rows)
    assert all(
        abs(counts[shard] - len(rows) / num_shards) < 1 for shard in range(num_shards)
    )
    assert sorted((row["shard"], row["slot"]) for row in rows) == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]


def test_overflow_moves_clockwise_and_wraps_around():
    assert plan_placements(owners=[0, 1, 2], loads=[1, 7, 1], capacities=[3, 3, 3]) == [
        Placement(arc=0, first=0, end=1, shard=0, slot=0),
        Placement(arc=1, first=0, end=3, shard=1, slot=0),
        Placement(arc=2, first=0, end=1, shard=2, slot=0),
        Placement(arc=1, first=3, end=5, shard=2, slot=1),
        Placement(arc=1, first=5, end=7, shard=0, slot=1),
    ]


def test_keys_map_to_next_virtual_node_when_under_capacity(spark):
    ring_nodes = sorted(
        spark.range(40)
        .selectExpr("xxhash64('ring', id div 8, id % 8)", "id div 8")
        .collect()
    )
    expected = {
        key: ring_nodes[bisect_left(ring_nodes, (position,)) % len(ring_nodes)][1]
        for key, position in spark.range(2000)
        .selectExpr("id", "xxhash64(id)")
        .collect()
    }
    sharded_df = assign_shards(make_documents(spark, 2000), 5, virtual_nodes=8, slack=9)
    assert shards_by_id(sharded_df) == expected


def test_overflow_matches_sequential_reference(spark):
    ring_nodes = sorted(
        spark.range(40)
        .selectExpr("xxhash64('ring', id div 8, id % 8)", "id div 8")
        .collect()
    )
    keys_df = spark.range(2000).selectExpr(
        "xxhash64('order', id, string(id))", "id", "xxhash64(id)"
    )
    keys_by_node = [[] for _ in ring_nodes]
    expected = {}
    remaining_capacity = [400] * 5
    for _, key, position in sorted(keys_df.collect(), reverse=True):
        keys_by_node[bisect_left(ring_nodes, (position,)) % len(ring_nodes)].append(key)

    def fill_shard(pending_keys: list[int], shard: int) -> None:
        while pending_keys and remaining_capacity[shard]:
            expected[pending_keys.pop()] = shard
            remaining_capacity[shard] -= 1

    for node_keys, (_, shard) in zip(keys_by_node, ring_nodes, strict=True):
        fill_shard(node_keys, shard)
    assert sum(remaining_capacity) > 100
    overflow_keys = []
    for node_keys, (_, shard) in zip(
        keys_by_node + [[]] * len(ring_nodes), ring_nodes * 2, strict=True
    ):
        overflow_keys += node_keys
        fill_shard(overflow_keys, shard)
    assert (
        shards_by_id(assign_shards(make_documents(spark, 2000), 5, virtual_nodes=8))
        == expected
    )


def test_adding_a_shard_reassigns_few_rows(spark):
    before, after = (
        shards_by_id(assign_shards(make_documents(spark, 30_000), n)) for n in (20, 21)
    )
    assert sum(before[key] != after[key] for key in before) < 2 * 30_000 / 21


def test_hot_key_split_is_independent_of_partitioning(spark, configure):
    skewed_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "string(id) AS text"
    )
    baseline = collect_records(assign_shards(skewed_df, 7))
    assert_balanced_and_contiguous(baseline, 7)
    configure({"spark.sql.shuffle.partitions": "11"})
    assert as_multiset(
        collect_records(assign_shards(skewed_df.repartition(5), 7))
    ) == as_multiset(baseline)


def test_assigns_all_edge_case_rows_without_python_udfs(spark):
    docs_df = with_conflicting_columns(make_df(spark, edge_case_documents()))
    sharded_df = assign_shards(docs_df, 5)
    assert_balanced_and_contiguous(collect_records(sharded_df), 5)
    assert as_multiset(
        collect_records(sharded_df.drop("shard", "slot"))
    ) == as_multiset(collect_records(docs_df.drop("shard", "slot")))
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()


def test_accepts_empty_table_and_rejects_zero_shards(spark):
    assert assign_shards(make_df(spark, []), 3).count() == 0
    with pytest.raises(ValueError, match="ring"):
        assign_shards(make_df(spark, []), 0)


def test_report_on_the_sample_corpus(spark, town):
    rows = collect_records(document_shards(spark, town))
    assert_balanced_and_contiguous(rows, 40)
    sizes_df = read_table(spark, town, "documents").selectExpr(
        "doc_id", "octet_length(text)"
    )
    assert {row["doc_id"]: row["size"] - 16 for row in rows} == dict(sizes_df.collect())
