from __future__ import annotations

import numpy as np

from digzone.llm.learning import uniform
from digzone.llm.quality import CoTrainingConfig, score_documents, select_pseudo_labels
from digzone.llm.rows import read_table
from tests.llm.corpus import (
    as_multiset,
    make_df,
    edge_case_documents,
    generate_text,
    collect_records,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_co_training_learns_features_absent_from_labelled_data(spark):
    # In these synthetic pages, "jackpot" is common in the spam source but never in a labelled page.
    rows, labels = [], []
    for n in range(900):
        is_good = n % 2
        keyword = "thesis" if is_good else "casino" if n < 300 else "jackpot"
        rows.append((n, f"{keyword} w{n}", "aa", "journal" if is_good else "spam"))
        labels += [(n, is_good)] * (n < 300)
    docs_df = make_df(spark, [*rows, (-1, "jackpot", "aa", "new")])
    labels_df = make_df(spark, labels, LABEL_SCHEMA)
    baseline, co_trained = (
        score_documents(docs_df, labels_df, settings=CoTrainingConfig(rounds))
        .filter("doc_id = -1")
        .first()
        for rounds in (0, 2)
    )
    assert baseline["quality_content"] > 0.3 and co_trained["quality_content"] < 0.1


def test_most_confident_rows_fill_pseudo_label_quotas_despite_ties(spark):
    scored_df = spark.range(30_000).withColumn("priority", uniform("id"))
    scored_df = scored_df.selectExpr(
        "*", "(id - 15000) / 1000 AS content", "if(id < 20, -9, 5D) AS page"
    )
    pseudo_labels = collect_records(
        select_pseudo_labels(scored_df, 1000, 0.7, 0.95).join(scored_df, "priority")
    )

    def get_selected_ids(teacher: str, label: int) -> list[int]:
        return [
            row["id"]
            for row in pseudo_labels
            if (row["teacher"], row["label"]) == (teacher, label)
        ]

    assert (
        abs(len(get_selected_ids("content", 1)) - 700) < 50
        and min(get_selected_ids("content", 1)) > 28_900
    )
    assert (
        abs(len(get_selected_ids("content", 0)) - 300) < 50
        and max(get_selected_ids("content", 0)) < 700
    )
    assert abs(len(get_selected_ids("page", 1)) - 700) < 100
    assert sorted(get_selected_ids("page", 0)) == list(range(20))


def test_held_out_accuracy_and_calibration_on_the_sample_corpus(spark, town):
    docs_df, labels_df = (
        read_table(spark, town, name) for name in ("documents", "labels")
    )
    scores_df = score_documents(
        docs_df, labels_df.filter("doc_id % 4 != 0"), ("quality", "toxic")
    )
    held_out = collect_records(
        scores_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    )
    for target in ("quality", "toxic"):
        y_true, y_prob = np.array(
            [(row[target], row[f"{target}_score"]) for row in held_out]
        ).T
        assert np.mean((y_prob > 0.5) == y_true) > 0.92
        assert np.mean((y_prob - y_true) ** 2) < 0.6 * np.var(y_true)


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    rows = [
        (n, generate_text(n, 30) if n % 2 else "$$$ !!! " * n, "aa", "web")
        for n in range(60)
    ]
    labels = [(n, n % 2) for n in range(40)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (777, 0),
        (9007, 1),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows + edge_case_documents()))
    scores = collect_records(
        score_documents(
            docs_df, with_conflicting_columns(make_df(spark, labels, LABEL_SCHEMA))
        )
    )
    assert as_multiset(row["doc_id"] for row in scores) == as_multiset(
        row[0] for row in rows + edge_case_documents()
    )
    assert all(0 <= row["quality_score"] <= 1 for row in scores)
    unlabelled_rows = [row for row in scores if row["doc_id"] in range(40, 60)]
    assert all(
        (row["quality_score"] > 0.5) == row["doc_id"] % 2 for row in unlabelled_rows
    )


def test_handles_empty_documents_and_labels(spark):
    empty_labels_df = make_df(spark, [], LABEL_SCHEMA)
    config = CoTrainingConfig(rounds=1)
    assert (
        score_documents(make_df(spark, []), empty_labels_df, settings=config).count()
        == 0
    )
    assert (
        score_documents(
            make_df(spark, [(1, "text")]), empty_labels_df, settings=config
        ).first()[1]
        == 0.5
    )
