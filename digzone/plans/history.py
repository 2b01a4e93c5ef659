"""Backfill point-in-time lookback counts for past month ends."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, lit

from digzone.functions.times import (
    count_timestamps_before,
    month_ends,
    format_month,
    years_before,
)
from digzone.operators.keyed import spread, estimate_task_count, union_all
from digzone.operators.lineage import materialize, scoped
from digzone.operators.spatial_join import sites, spatial_join
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources.catalog import Catalog, Source
from digzone.sources.views import pooled_shapes

DEFAULT_YEARS = 4
COUNT_COLUMNS = ("recent_call_count", "stale_inspection_count")


@scoped
def lookback_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
    first_month: date | None = None,
    last_month: date | None = None,
) -> DataFrame:
    """Backfill recent call and stale inspection counts per project id, as known at each month end.

    The range defaults to the four years before the as-of month. The output is partitioned by
    month, and a run overwrites only the partitions in its range.
    """
    catalog = Catalog(spark, source, settings)
    as_of_month = catalog.settings.as_of.replace(day=1)
    as_of_times = month_ends(
        first_month or years_before(as_of_month, DEFAULT_YEARS),
        last_month or as_of_month - timedelta(days=1),
    )
    if not as_of_times:
        raise ValueError("The first month is after the last")
    history = catalog.output_table(output)
    months = [f"{ts:%Y-%m}" for ts in as_of_times]
    history.replace_parts(
        lookback_counts(catalog, as_of_times), format_month(col("as_of")), months
    )
    return history.read(months)


def lookback_counts(catalog: Catalog, as_of_times: Sequence[datetime]) -> DataFrame:
    """Compute counts per project id at each of the sorted ``as_of_times`` with one spatial join.

    Each row has a validity interval, so a joined pair adds one positive and one negative delta to
    a running total, regardless of the number of timestamps. Totals are forward-filled only in the
    last step, so the exploded rows are never grouped or sorted.
    """
    buffers = pooled_shapes(catalog)
    intervals = sites(
        _build_validity_intervals(catalog, as_of_times).filter("since < until"),
        "record",
        count("*").alias("weight"),
        by=["is_call", "since", "until"],
    )
    deltas = spatial_join(buffers, materialize(intervals), catalog.grid).selectExpr(
        "project_id",
        "is_call",
        "stack(2, since, weight, until, -weight) AS (step, change)",
    )
    net_deltas = (
        union_all([deltas, buffers.selectExpr("project_id", "0 AS step")])
        .filter(col("step") < len(as_of_times))
        .groupBy("project_id", "step")
        .agg(
            expr("sum(if(is_call, change, 0)) AS recent_call_count"),
            expr("sum(if(NOT is_call, change, 0)) AS stale_inspection_count"),
        )
    )

    window = Window.partitionBy("project_id").orderBy("step")
    running_totals = [F.sum(name).over(window).alias(name) for name in COUNT_COLUMNS]
    next_change = lead("step", default=len(as_of_times)).over(window).alias("until")
    as_of = lit([str(ts) for ts in as_of_times]).cast("array<timestamp_ntz>")[
        col("step")
    ]
    return (
        spread(
            net_deltas,
            "project_id",
            at_least=estimate_task_count(buffers.count() * len(as_of_times)),
        )
        .select("project_id", "step", next_change, *running_totals)
        .withColumn("step", expr("explode(sequence(step, until - 1))"))
        .select("project_id", as_of.alias("as_of"), *COUNT_COLUMNS)
    )


def _build_validity_intervals(
    catalog: Catalog, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Return calls and inspections with their ``[since, until)`` index range in ``as_of_times``."""
    settings = catalog.settings
    call_cutoffs = [years_before(ts, settings.call_years) for ts in as_of_times]
    stale_cutoffs = [years_before(ts, settings.inspection_years) for ts in as_of_times]
    first_loaded_index = count_timestamps_before("loaded_at", as_of_times)
    first_stale_index = count_timestamps_before(
        "inspection_date", stale_cutoffs, or_at=True
    )
    # No cutoff precedes a null date, so undated calls never count and undated inspections are
    # always stale.
    calls = catalog.layer("work_requests").selectExpr(
        "request_id AS record",
        "shape",
        "true AS is_call",
        f"{first_loaded_index} AS since",
        f"{count_timestamps_before('request_date', call_cutoffs)} AS until",
    )
    inspections = catalog.layer("sani_inspections").selectExpr(
        "inspection_id AS record",
        "shape",
        "false AS is_call",
        f"greatest({first_loaded_index}, {first_stale_index}) AS since",
        f"{len(as_of_times)} AS until",
    )
    return calls.unionByName(inspections)
