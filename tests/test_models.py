"""Tests that the models beat simple baselines on held-out data, without data leakage."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import numpy as np

from digzone.models import material as material_model
from digzone.models.business_line import LINE_LABELS, classify_request_business_line
from digzone.models.call_forecast import forecast_project_calls
from digzone.models.defect_risk import predict_severe_pipe_defects
from digzone.models.k_means import fit_centres
from digzone.models.material import impute_pipe_material
from digzone.models.segments import FEATURE_EXPRESSIONS, segment_projects
from digzone.sources.catalog import Locations
from digzone.statements import render_statement
from tests.support.tables import (
    assert_same_rows,
    read_table,
    rows,
    run_sql,
    write_file,
    write_tables,
)


def override_table(folder: str, tmp_path, table: str, records: list[dict]) -> Locations:
    write_file(tmp_path / "changed.parquet", table, records)
    return Locations(folder, {table: str(tmp_path / "changed.parquet")})


def accuracy_gain_over_baseline(labels, predictions) -> float:
    return (labels == predictions).mean() - max(Counter(labels).values()) / len(labels)


def test_business_line_classifier_beats_baseline_and_is_case_insensitive(
    spark, town, tmp_path
):
    calls = read_table(town, "work_requests")
    uppercase_calls = [
        call
        | {
            "request_id": -1 - call["request_id"],
            "line_of_business": None,
            "description": text.upper(),
        }
        for call in calls[:500]
        if (text := call["description"]) and text.isascii()
    ]
    source = override_table(town, tmp_path, "work_requests", calls + uppercase_calls)
    predictions = (
        classify_request_business_line(spark, source)
        .toPandas()
        .set_index("request_id", verify_integrity=True)
    )
    test_set = predictions[predictions.data_role == "test"]
    assert len(predictions) == len(
        {call["request_id"] for call in calls + uppercase_calls}
    )
    assert (
        accuracy_gain_over_baseline(test_set.known_line, test_set.predicted_line) >= 0.1
    )
    assert (
        set(predictions.predicted_line) == set(LINE_LABELS)
        and predictions.confidence.between(0, 1).all()
    )
    assert (
        predictions.known_line.isna() == (predictions.data_role == "unlabelled")
    ).all()
    copies = predictions[predictions.index < 0]
    assert list(copies.predicted_line) == list(
        predictions.predicted_line[-1 - copies.index]
    )


def test_defect_risk_meets_auc_threshold_without_leakage(spark, town, tmp_path):
    predictions = predict_severe_pipe_defects(spark, town).orderBy("line_id").toPandas()
    labelled = predictions.dropna()
    is_severe = labelled.later_severe.astype(bool)
    ranks = labelled.risk.rank()[is_severe]
    assert (ranks.mean() - (len(ranks) + 1) / 2) / (~is_severe).sum() >= 0.7

    pre_cutoff_inspections = [
        row
        for row in read_table(town, "sani_inspections")
        if row["inspection_date"] and row["inspection_date"] < datetime(2021, 1, 15)
    ]
    pre_cutoff_result = predict_severe_pipe_defects(
        spark,
        override_table(town, tmp_path, "sani_inspections", pre_cutoff_inspections),
    )
    assert np.allclose(
        pre_cutoff_result.orderBy("line_id").toPandas().risk, predictions.risk
    )


def test_every_pipe_gets_risk_score_and_correct_label_on_dirty_data(spark, untidy):
    actual = rows(predict_severe_pipe_defects(spark, untidy))
    labels_sql = """
        SELECT l.line_id, bool_or(quick_rating[1] >= '4') FROM sani_lines l
        LEFT JOIN sani_inspections i ON i.line_id = l.line_id
            AND regexp_matches(quick_rating, '^[0-5]')
            AND inspection_date BETWEEN TIMESTAMP '2021-01-15' AND TIMESTAMP '2024-01-15'
        GROUP BY ALL"""
    assert_same_rows([row[:2] for row in actual], rows(run_sql(untidy, labels_sql)))
    assert all(0 <= risk <= 1 for *_, risk in actual)


def test_material_imputation_beats_baseline_in_each_network(spark, town):
    for _, pipes in impute_pipe_material(spark, town).toPandas().groupby("network"):
        labelled = pipes.dropna(subset="known_material")
        assert set(pipes.predicted_material) <= set(labelled.known_material)
        assert (
            accuracy_gain_over_baseline(
                labelled.known_material, labelled.predicted_material
            )
            >= 0.1
        )


def test_material_imputation_excludes_own_label(spark, tmp_path):
    shared_features = {
        "install_year": 1990,
        "diameter_in": 8,
        "upstream_structure_id": 1,
        "downstream_structure_id": 1,
    }
    folder = write_tables(
        tmp_path,
        sani_lines=[
            shared_features | {"line_id": n, "material": material}
            for n, material in enumerate("ABCDEF")
        ],
        storm_lines=[
            {"line_id": 0, "material": "CMP "},
            {"line_id": 1, "material": "UNK"},
        ],
    )
    actual = sorted(rows(impute_pipe_material(spark, folder)))
    assert [row[3] for row in actual] == ["B", "A", "A", "A", "A", "A", None, "CMP"]


def test_material_can_win_vote_without_being_mode_of_any_group(spark, tmp_path):
    # X ranks fourth by frequency at each end of pipe 0, but is the only material at both ends.
    materials_by_structure = {1: "AAABBBCCCXX", 2: "DDDEEEFFFXX"}
    pipes = [{"upstream_structure_id": 1, "downstream_structure_id": 2}] + [
        {"upstream_structure_id": structure_id, "material": material}
        for structure_id, materials in materials_by_structure.items()
        for material in materials
    ]
    folder = write_tables(
        tmp_path, sani_lines=[p | {"line_id": n} for n, p in enumerate(pipes)]
    )
    assert min(rows(impute_pipe_material(spark, folder))) == ("sani", 0, None, "X")


def test_forecast_beats_prior_year_baseline_without_leakage(spark, town, tmp_path):
    result = forecast_project_calls(spark, town)
    forecasts = result.toPandas()
    errors = [
        ((np.log1p(c) - np.log1p(forecasts.calls_2023)) ** 2).mean()
        for c in (forecasts.forecast_2023, forecasts.calls_2022)
    ]
    assert errors[0] < errors[1] and (forecasts.forecast_2023 >= 0).all()

    counts_sql = f"""
        SELECT project_id, project_type,
            count(DISTINCT request_id) FILTER (year(request_date) = 2022),
            count(DISTINCT request_id) FILTER (year(request_date) = 2023)
        FROM ({render_statement("project_members")})
        LEFT JOIN ({render_statement("buffer_features")}) USING (buffer_id)
        LEFT JOIN work_requests ON layer = 'work_requests' AND feature_id = request_id
        GROUP BY ALL"""
    assert_same_rows(
        rows(result.drop("forecast_2023")), rows(run_sql(town, counts_sql))
    )

    pre_cutoff_calls = [
        c
        for c in read_table(town, "work_requests")
        if c["request_date"] and c["request_date"].year < 2023
    ]
    pre_cutoff_result = forecast_project_calls(
        spark, override_table(town, tmp_path, "work_requests", pre_cutoff_calls)
    )
    assert_same_rows(
        rows(pre_cutoff_result.drop("calls_2023")), rows(result.drop("calls_2023"))
    )


def test_segments_explain_sufficient_variance(spark, town):
    segments = segment_projects(spark, town).toPandas()
    project_ids = {row["project_id"] for row in read_table(town, "project_buffers")} - {
        None
    }
    assert sorted(segments.project_id) == sorted(project_ids)
    assert sorted(set(segments.segment)) == [1, 2, 3, 4, 5]
    assert (segments.distance**2).mean() < 0.6 * len(FEATURE_EXPRESSIONS)
    assert (
        segments[segments.segment == 1].calls.mean()
        < segments[segments.segment == 5].calls.mean()
    )


def test_segments_are_independent_of_shuffle_partition_count(spark, town, configure):
    results = []
    for partitions in ("4", "8", "200"):
        configure({"spark.sql.shuffle.partitions": partitions})
        results.append(sorted(rows(segment_projects(spark, town))))
    assert results[0] == results[1] == results[2]


def test_centres_initialized_from_small_sample_converge_on_full_data(spark):
    points = spark.range(600).selectExpr(
        "id", "array(id % 2 * 10000 + id div 2) AS scores"
    )
    centres = fit_centres(points, "id", count=2, tolerance=0, sample_rows=10)
    assert sorted(centres.ravel()) == [149.5, 10149.5]


def test_voting_avoids_cross_join_of_pipes_and_materials(spark, tmp_path, monkeypatch):
    vote_row_counts = []
    original_votes_of_others = material_model._votes_of_others

    def spy_votes_of_others(*args):
        votes = original_votes_of_others(*args)
        vote_row_counts.append(votes.count())
        return votes

    monkeypatch.setattr(material_model, "_votes_of_others", spy_votes_of_others)
    materials = [f"M{n % 30}" for n in range(900)] + ["PVC"] * 100
    pipes = [
        {"line_id": n, "material": material} for n, material in enumerate(materials)
    ]
    actual = rows(impute_pipe_material(spark, write_tables(tmp_path, sani_lines=pipes)))
    assert_same_rows(
        actual, [("sani", n, material, "PVC") for n, material in enumerate(materials)]
    )
    assert sum(vote_row_counts) < 2 * len(pipes)
