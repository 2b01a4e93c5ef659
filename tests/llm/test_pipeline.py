from __future__ import annotations

from collections import Counter
from functools import partial
from itertools import pairwise
from pathlib import Path

import corpus_pipeline
from digzone.operators.lineage import get_shared_folder
from tests.llm.corpus import (
    replace_random_words,
    make_df,
    edge_case_documents,
    generate_text,
    collect_records,
    with_conflicting_columns,
)

QUESTION = generate_text("question", 30)


def write_tables(spark, data_dir, documents: list[tuple]) -> str:
    with_conflicting_columns(make_df(spark, documents)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = make_df(spark, [(1, QUESTION)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_handles_edge_cases(
    spark, tmp_path, monkeypatch
):
    languages = ("aa", "bb", "cc")
    sources = ("web", "web", "books", "code")
    clean_docs = [
        (n, generate_text(n, 150, languages[n % 3]), languages[n % 3], sources[n % 4])
        for n in range(90)
    ]
    docs_to_drop = [
        (100, clean_docs[0][1], "aa", "code"),
        (101, replace_random_words(clean_docs[3][1], 0, 1), "aa", "code"),
        (
            102,
            f"{generate_text('before', 50)} {QUESTION} {generate_text('after', 50)}",
            "aa",
            "web",
        ),
    ]
    documents = clean_docs + docs_to_drop + edge_case_documents()
    stage_inputs = []

    def spy_stage(stage, spark, docs_df, data_dir):
        stage_inputs.append(docs_df.toArrow())
        return stage(spark, docs_df, data_dir)

    stages = [
        (name, partial(spy_stage, stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_paths = set(shared_dir.iterdir())
    output_rows = collect_records(
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, documents))
    )
    assert len(set(shared_dir.iterdir()) - existing_paths) == 1

    id_counts = [Counter(table["doc_id"].to_pylist()) for table in stage_inputs]
    id_counts.append(Counter(row["doc_id"] for row in output_rows))
    language_filtered, duplicates, contaminated, _, lost_in_sharding = (
        before - after for before, after in pairwise(id_counts)
    )
    assert set(language_filtered) - {9006} == {9001, 9002, 9003, 9004, None}
    assert (
        duplicates == {100: 1, 101: 1, 9007: 1}
        and contaminated == {102: 1}
        and not lost_in_sharding
    )
    assert id_counts[4] != id_counts[3] and id_counts[4] <= id_counts[3] + id_counts[3]
    assert all(
        table.column_names == with_conflicting_columns(make_df(spark, [])).columns
        for table in stage_inputs
    )
    assert (
        len({(row["shard"], row["slot"]) for row in output_rows})
        == len(output_rows)
        == id_counts[4].total()
    )
    assert {row["rank"] for row in output_rows} == {"my rank"}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).count() == 0
