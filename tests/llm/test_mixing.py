from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from digzone.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources, plan_mix
from digzone.llm.reports import source_mix
from tests.llm.corpus import (
    as_multiset,
    make_df,
    edge_case_documents,
    generate_text,
    collect_records,
    with_conflicting_columns,
)

WEIGHTS_SCHEMA = "source string, weight double"


def exact_targets(sizes: dict) -> dict:
    """Allocate 1.5x the total size by cyclic weights 5, 2, 1, capping each source at 2x its size."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    remaining_budget, targets = Fraction(3, 2) * sum(sizes.values()), {}
    while True:
        allocations = {
            source: remaining_budget * weights[source] / sum(weights.values())
            for source in weights
        }
        capped_sources = [
            source for source in weights if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_meets_targets(rows: list[dict]) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        assert row["size"] == len((row["text"] or "").encode().split())
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in exact_targets(sizes).items():
        source_rows, expected_copies = rows_by_source[source], target / max(
            sizes[source], 1
        )
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert all(row["target"] == pytest.approx(float(target)) for row in source_rows)
        assert {row["copies"] for row in source_rows} <= {
            math.floor(expected_copies),
            math.ceil(expected_copies),
        }
        sampled_size = sum(row["size"] * row["copies"] for row in source_rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in source_rows)


def documents() -> list[tuple]:
    sources = ["web"] * 4 + ["Books", "code", None, "z", "é"]
    return [
        (n, generate_text(n, 1 + n * n % 97), "aa", sources[n % 9]) for n in range(400)
    ]


def test_each_source_is_within_one_document_of_its_target(spark, configure):
    docs_df = make_df(spark, documents())
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    plan = collect_records(plan_mix(docs_df, weights_df))
    assert_meets_targets(plan)
    configure({"spark.sql.shuffle.partitions": "17"})
    assert as_multiset(
        collect_records(plan_mix(docs_df.repartition(5), weights_df))
    ) == as_multiset(plan)


def test_copy_counts_match_reference_systematic_sampling(spark):
    docs_df = make_df(spark, documents())
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1))).selectExpr(
        "*",
        "xxhash64(doc_id, 0) AS draw",
        "pmod(xxhash64(struct(source), 0), 65536) AS offset",
    )
    prefix_sums = {}
    for row in sorted(
        collect_records(plan_df), key=lambda row: (row["size"], row["draw"])
    ):
        previous_sum = prefix_sums.get(row["source"], Fraction(row["offset"], 65536))
        prefix_sums[row["source"]] = (
            previous_sum + Fraction(row["target"]) / row["source_size"]
        )
        assert row["copies"] == math.floor(prefix_sums[row["source"]]) - math.floor(
            previous_sum
        )


def test_edge_case_rows_are_replicated_as_planned(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, documents()[:60] + edge_case_documents())
    )
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    plan = collect_records(plan_mix(docs_df, weights_df))
    mixed_df = mix_sources(docs_df, weights_df)
    assert_meets_targets(plan)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row["doc_id"] for row in collect_records(mixed_df)) == Counter(
        row["doc_id"] for row in plan for _ in range(row["copies"])
    )
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def test_excludes_unweighted_sources_and_caps_others_at_max_repeats(spark):
    docs_df = make_df(spark, [(n, "", "aa", "abcd"[n % 4]) for n in range(40)])
    weights_df = make_df(
        spark,
        [("a", 1.0), ("a", 1.0), ("b", 0.0), ("c", None), ("e", 9.0)],
        WEIGHTS_SCHEMA,
    )
    plan = collect_records(
        plan_mix(docs_df, weights_df, MixConfig(share=2, max_repeats=3), size=lit(5))
    )
    assert {(row["source"], row["target"], row["copies"]) for row in plan} == {
        ("a", 150.0, 3),
        *((source, 0.0, 0) for source in "bcd"),
    }


def test_empty_input_returns_no_rows(spark):
    docs_df = make_df(spark, [])
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df, (1,))).count() == 0


def test_report_on_the_sample_corpus(spark, town):
    docs_by_id = {
        doc["doc_id"]: doc
        for doc in pq.read_table(f"{town}/documents.parquet").to_pylist()
    }
    rows = [
        docs_by_id[row["doc_id"]] | row
        for row in collect_records(source_mix(spark, town))
    ]
    assert len(rows) == len(docs_by_id) and all(
        r["taken"] == r["size"] * r["copies"] for r in rows
    )
    assert_meets_targets(rows)
