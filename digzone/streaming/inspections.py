"""Streaming jobs for pipe inspections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from digzone.functions.codes import NO_DEFECT_RATING
from digzone.functions.times import timestamp_literal
from digzone.operators.keyed import union_all
from digzone.operators.lineage import scoped
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources.catalog import Catalog, Source
from digzone.sources.views import NETWORKS, PIPE_KEY
from digzone.streaming.runner import StreamOptions
from digzone.streaming.totals import MergeRule, RunningTotals


@scoped
def stream_pipe_latest_condition(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Incrementally update each pipe's latest and worst rating from both networks' inspections.

    Both are max aggregates, so a late-arriving older inspection never overwrites a newer one. An
    inspection that is future-dated at ingestion is stored separately, keyed by its ``due`` time,
    and can count as the latest from then on. ``pipe_condition`` can query the table at any time.
    """
    catalog = Catalog(spark, source, settings)
    incoming_df = union_all(
        catalog.stream(f"{network}_inspections", options.files_per_batch)
        .filter("line_id IS NOT NULL")
        .select(
            lit(network).alias("network"),
            "line_id",
            "inspection_id",
            "inspection_date",
            "quick_rating",
        )
        for network in NETWORKS
    )

    def prepare_updates(inspections_df: DataFrame) -> DataFrame:
        inspection_date = col("inspection_date")
        dated_inspection = when(
            inspection_date.isNotNull(),
            struct(inspection_date, "inspection_id", "quick_rating"),
        )
        return inspections_df.select(
            *PIPE_KEY,
            when(
                inspection_date > timestamp_literal(settings.pinned().as_of),
                inspection_date,
            ).alias("due"),
            lit(1).alias("inspection_count"),
            col("quick_rating").alias("worst"),
            dated_inspection.alias("last"),
        )

    rule = MergeRule(
        [*PIPE_KEY, "due"], {"inspection_count": "sum", "worst": "max", "last": "max"}
    )
    totals = RunningTotals(catalog.output_table(output), prepare_updates, rule)
    totals_df = totals.follow(
        incoming_df.dropDuplicates(["network", "inspection_id"]), options
    )
    return pipe_condition(totals_df, settings)


def pipe_condition(totals_df: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Aggregate the stream's ``read_totals`` output to one row per pipe, as of now by default."""
    is_effective = col("last.inspection_date") <= timestamp_literal(
        settings.pinned().as_of
    )
    return (
        totals_df.groupBy(PIPE_KEY)
        .agg(
            F.sum("inspection_count").alias("inspection_count"),
            F.max("worst").alias("worst"),
            F.max(when(is_effective, col("last"))).alias("last"),
        )
        .selectExpr(
            *PIPE_KEY,
            "inspection_count",
            f"coalesce(worst, '{NO_DEFECT_RATING}') AS max_quick_rating",
            "last.inspection_id AS last_inspection_id",
            "last.inspection_date AS last_inspection_date",
            "last.quick_rating AS last_quick_rating",
        )
    )
