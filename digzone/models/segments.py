"""Cluster projects into segments by their refreshed summary metrics."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, greatest, lit, log1p, sqrt

from digzone.models.k_means import fit_centres, nearest_centre
from digzone.operators.lineage import materialize, scoped
from digzone.plans.refresh.columns import build_totals_update
from digzone.plans.refresh.tallies import LAYERS, tally
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources.catalog import Catalog, Source

# Clustering features, as SQL expressions over the summary columns.
FEATURE_EXPRESSIONS = {
    "sanitary_assets": "sani_line_count + sani_structure_count",
    "storm_assets": "storm_line_count + storm_structure_count",
    "defects": "greatest(sani_observed_iandi_count + sani_structural_defect_count, 0)",
    "stale_inspections": "sani_no_inspection_count + storm_no_inspection_count",
    "calls": "sani_fo_call_count + storm_fo_call_count",
    "priority_conduits": "pcswmm_hi_priority_line_count",
    "capital_outlines": "cip_project_count",
}

# Minimum absolute z-score for a feature to appear in a segment's profile.
NOTABLE_Z_SCORE = 0.5

# Logarithms and z-scores use fixed-point integers, so their sums are exact in any order.
FIXED_POINT_SCALE = 1_000_000
# Convergence threshold for centre movement per iteration, in standard deviations.
TOLERANCE = 0.001


@scoped
def segment_projects(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    segments: int = 5,
) -> DataFrame:
    """Cluster project ids by their asset, condition and call metrics using k-means.

    Features are recomputed, log-transformed and standardised. The result has one row per id, with
    its ``segment`` (numbered from lowest to highest activity), the segment's text ``profile``, the
    ``distance`` to the segment's centre and the raw features. The same input produces the same
    segments on any Spark cluster.
    """
    catalog = Catalog(spark, source, settings)
    totals = build_totals_update(tally(catalog, LAYERS), LAYERS).source.filter(
        "project_id IS NOT NULL"
    )
    feature_exprs = [f"{expr} AS {name}" for name, expr in FEATURE_EXPRESSIONS.items()]
    projects = materialize(totals.selectExpr("project_id", *feature_exprs))
    projects = projects.withColumn("scores", _standard_scores(projects))
    if projects.isEmpty():
        centres = np.zeros((1, len(FEATURE_EXPRESSIONS)))
    else:
        centres = fit_centres(
            projects, "project_id", segments, TOLERANCE * FIXED_POINT_SCALE
        )
    centres = centres[np.argsort(centres.sum(axis=1), kind="stable")]
    profiles = lit([_describe_centre(centre / FIXED_POINT_SCALE) for centre in centres])
    return projects.withColumn("own", nearest_centre(centres)).select(
        "project_id",
        (col("own.number") + 1).alias("segment"),
        profiles[col("own.number")].alias("profile"),
        F.round(sqrt("own.squared") / FIXED_POINT_SCALE, 6).alias("distance"),
        *FEATURE_EXPRESSIONS,
    )


def _standard_scores(projects: DataFrame) -> Column:
    log_features = [
        floor(log1p(name) * FIXED_POINT_SCALE) for name in FEATURE_EXPRESSIONS
    ]
    decimal_type = "decimal(28, 0)"
    sum_exprs = (
        array(F.sum(x.cast(decimal_type)), F.sum((x * x).cast(decimal_type)))
        for x in log_features
    )
    count, *moments = projects.select(
        greatest(F.count("*"), lit(1)), *sum_exprs
    ).first()
    z_scores = []
    for feature, (total, sum_squares) in zip(log_features, moments):
        total = int(total or 0)
        sum_squares = int(sum_squares or 0)
        stddev = math.sqrt(count * sum_squares - total * total) / count or 1.0
        z_scores.append(floor((feature - total / count) * (FIXED_POINT_SCALE / stddev)))
    return array(*z_scores)


def _describe_centre(centre: Sequence[float]) -> str:
    """Describe a centre by its two most extreme features, e.g. ``many calls, few storm assets``."""
    top_features = sorted(
        zip(centre, FEATURE_EXPRESSIONS), key=lambda pair: -abs(pair[0])
    )[:2]
    phrases = [
        f"{'many' if z_score > 0 else 'few'} {name.replace('_', ' ')}"
        for z_score, name in top_features
        if abs(z_score) >= NOTABLE_Z_SCORE
    ]
    return ", ".join(phrases) or "typical"
