"""Streaming jobs for service calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    when,
)

from digzone.functions import shapes
from digzone.functions.codes import code
from digzone.functions.times import (
    HOUR,
    SECOND,
    to_micros,
    micros_between,
    format_month,
    period_number,
)
from digzone.operators.keyed import union_all
from digzone.operators.lineage import scoped
from digzone.operators.spatial_join import ProbedLayer, sites
from digzone.plans.refresh.columns import CALL_COUNTS
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources import views
from digzone.sources.catalog import CALL_MONTH, Catalog, Source
from digzone.streaming.runner import (
    StreamOptions,
    build_append_writer,
    read_appended,
    run_streams,
)
from digzone.streaming.totals import MergeRule, RunningTotals

# Each batch is repartitioned into request ID ranges of this size, so that a low-volume month
# produces few files and a high-volume month is spread over many tasks.
RECORDS_PER_FILE = 1_000_000


@scoped
def stream_request_ingest(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Validate and deduplicate incoming calls and append them to a table partitioned by month.

    Valid calls are relabelled and written to ``<output>/calls``. Invalid calls are written
    unchanged, with their status, to ``<output>/quarantine``. Returns the status of every call in
    both tables.
    """
    catalog = Catalog(spark, source, settings)
    output_dir = catalog.output_folder(output)
    status = (
        when(shapes.is_invalid_shape(), "void_shape")
        .when(col("request_date").isNull(), "no_date")
        .when(col("request_date") > col("loaded_at"), "future_date")
        .otherwise("ok")
    )
    incoming_df = catalog.stream("work_requests", options.files_per_batch).withColumn(
        "status", status
    )
    valid_df = catalog.relabel(
        incoming_df.filter("status = 'ok'").dropDuplicates(["request_id"])
    )
    partitioned_df = valid_df.withColumn(
        CALL_MONTH, format_month(col("request_date"))
    ).repartition(CALL_MONTH, expr(f"request_id div {RECORDS_PER_FILE}"))
    invalid_df = incoming_df.filter("status != 'ok'").dropDuplicates(["request_id"])
    calls_path = f"{output_dir}/calls"
    quarantine_path = f"{output_dir}/quarantine"
    run_streams(
        output_dir,
        options,
        calls=build_append_writer(partitioned_df, calls_path).partitionBy(CALL_MONTH),
        quarantine=build_append_writer(invalid_df, quarantine_path),
    )
    written_df = union_all(
        [
            read_appended(partitioned_df, calls_path),
            read_appended(invalid_df, quarantine_path),
        ]
    )
    return written_df.select("request_id", "status", CALL_MONTH, "shape.srid")


@scoped
def stream_work_request_counts(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Incrementally update the sanitary and storm call counts for each project ID.

    The table stores sanitary, storm and uncategorised totals, because a published count falls back
    to the uncategorised total only until the first call in its category arrives. The lookback
    window is applied at ingestion; only the batch refresh expires calls that were already counted.
    """
    catalog = Catalog(spark, source, settings)
    line_of_business = code("line_of_business")
    category_filters = {
        name.lower(): line_of_business == name for name in CALL_COUNTS.values()
    }
    category_filters["uncategorised"] = line_of_business.isNull()
    buffers = ProbedLayer(views.pooled_shapes(catalog), catalog.grid, reused=True)

    def join_to_buffers(calls_df: DataFrame) -> DataFrame:
        call_sites = sites(
            calls_df,
            "request_id",
            *(
                count_if(condition).alias(category)
                for category, condition in category_filters.items()
            ),
        )
        return buffers.join(call_sites)

    rule = MergeRule(
        keys=["project_id"],
        combine=dict.fromkeys(category_filters, "sum"),
        derived={
            column: f"coalesce(nullif({name.lower()}, 0), uncategorised)"
            for column, name in CALL_COUNTS.items()
        },
    )
    totals = RunningTotals(catalog.output_table(output), join_to_buffers, rule)
    incoming_df = catalog.relabel(
        catalog.stream("work_requests", options.files_per_batch)
    )
    recent_df = incoming_df.filter(views.is_recent_call(catalog.settings))
    counts_df = totals.follow(
        recent_df.select("request_id", "line_of_business", "shape"), options
    )
    return counts_df.select("project_id", *CALL_COUNTS)


@scoped
def stream_call_surges(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
    min_calls: int = 3,
) -> DataFrame:
    """Emit an alert for each buffer and day with at least ``min_calls`` calls.

    The table stores every buffer and day that has a call and flags alerts with ``is_alert``, so a
    late-arriving call can trigger or update the alert for any earlier day.
    """
    catalog = Catalog(spark, source, settings)
    buffers = ProbedLayer(views.buffer_shapes(catalog), catalog.grid, reused=True)

    def join_to_buffers(calls_df: DataFrame) -> DataFrame:
        call_sites = sites(
            calls_df.withColumn("call_day", col("request_date").cast("date")),
            "request_id",
            count("*").alias("call_count"),
            F.min("request_date").alias("first_call"),
            F.max("request_date").alias("last_call"),
            by=["call_day"],
        )
        return buffers.join(call_sites)

    rule = MergeRule(
        keys=["buffer_id", "call_day"],
        combine={"call_count": "sum", "first_call": "min", "last_call": "max"},
        derived={"is_alert": f"call_count >= {min_calls}"},
    )
    daily_totals = RunningTotals(catalog.output_table(output), join_to_buffers, rule)
    incoming_df = (
        catalog.relabel(catalog.stream("work_requests", options.files_per_batch))
        .filter("request_date IS NOT NULL")
        .select("request_id", "request_date", "shape")
        .dropDuplicates(["request_id"])
    )
    return daily_totals.follow(incoming_df, options).filter("is_alert").drop("is_alert")


@scoped
def stream_call_followup_inspections(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
    within_hours: int = 720,
    lanes: int = 4,
) -> DataFrame:
    """Match calls to follow-up inspections of the same pipe with a stream-stream join.

    The join key includes the pipe and a time bucket of ``within_hours``, so a call is compared with
    two buckets of its pipe's inspections instead of the full history. To reduce skew, calls are
    salted with ``lanes`` values and each inspection is replicated for every salt, spreading a hot
    pipe over that many state partitions. Neither parameter may change across stream restarts.
    """
    catalog = Catalog(spark, source, settings)
    max_wait = within_hours * HOUR
    output_dir = catalog.output_folder(output)
    period = period_number(col("request_date"), max_wait)
    calls_df = (
        catalog.stream("work_requests", options.files_per_batch)
        .selectExpr("request_id", "sani_line_id AS line_id", "request_date")
        .filter("line_id IS NOT NULL AND request_date IS NOT NULL")
        .dropDuplicates(["request_id"])
        .withColumn("period", explode(array(period, period + 1)))
        .withColumn("lane", pmod(F.hash("request_id"), lanes))
    )
    inspections_df = (
        catalog.stream("sani_inspections", options.files_per_batch)
        .select("inspection_id", "line_id", "inspection_date", "quick_rating")
        .filter("line_id IS NOT NULL AND inspection_date IS NOT NULL")
        .dropDuplicates(["inspection_id"])
        .withColumn("period", period_number(col("inspection_date"), max_wait))
        .withColumn("lane", explode(sequence(lit(0), lit(lanes - 1))))
    )
    wait_micros = micros_between(col("request_date"), col("inspection_date"))
    matches_df = (
        calls_df.join(inspections_df, ["line_id", "period", "lane"])
        .filter(wait_micros.between(0, to_micros(max_wait)))
        .withColumn("wait_seconds", floor(wait_micros / to_micros(SECOND)))
        .select(
            "request_id", "inspection_id", "line_id", "quick_rating", "wait_seconds"
        )
    )
    run_streams(
        output_dir,
        options,
        matches=build_append_writer(matches_df, f"{output_dir}/matches"),
    )
    return read_appended(matches_df, f"{output_dir}/matches")
