"""Incremental refresh of the sanitary inspection columns, limited to affected projects."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from digzone.functions.times import timestamp_literal, years_before
from digzone.operators.keyed import Update, apply_updates, lookup_join
from digzone.operators.lineage import materialize, scoped
from digzone.operators.spatial_join import ProbedLayer, sites
from digzone.plans.refresh.columns import build_summary_aggregates, build_totals_update
from digzone.plans.refresh.tallies import has_pieces, tally
from digzone.settings import EXTRACT_SETTINGS, EXTRACT_LAST_RUN, Settings
from digzone.sources.catalog import Catalog, Source
from digzone.sources.schemas import BUFFERS
from digzone.sources.views import pooled_shapes

LAYER = "sani_inspections"


@scoped
def incremental_inspection_refresh(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
    last_run: datetime | None = None,
) -> DataFrame:
    """Refresh sanitary inspection summaries for the projects affected since the last run.

    ``last_run`` is required only on the first run, and has a default only for the extract. The
    as-of time is committed atomically with the table as a watermark that survives other jobs'
    writes. The next run starts from that watermark and the values published with it. An interrupted
    run commits nothing, and a rerun with the same as-of time reprocesses the same period.

    If ``output`` is the buffer table's own directory, only the project ID ranges containing an
    affected project are rewritten. Up-to-date inspection pieces cached there by another job are
    reused, but none are written, since that would cost more than the incremental run itself.
    """
    catalog = Catalog(spark, source, settings, output)
    if not has_pieces(catalog, LAYER):
        catalog.pieces = None
    target = catalog.output_table(output)
    as_of = catalog.settings.as_of
    previous_values, summary_cols = None, list(build_summary_aggregates(LAYER))
    if period := target.properties.get("inspection_period"):
        period_start, period_end = map(datetime.fromisoformat, period)
        last_run = period_start if period_end == as_of else period_end
        if not catalog.is_stored_at(BUFFERS, target.root):
            previous_values = Update(target.read().select("buffer_id", *summary_cols))
    elif last_run is None:
        if settings is not EXTRACT_SETTINGS:
            raise ValueError(
                f"No run is recorded at {target.root}; give the time of the last run"
            )
        last_run = EXTRACT_LAST_RUN
    if as_of < last_run:
        raise ValueError(f"The as-of time {as_of} is before the last run at {last_run}")

    affected_projects = materialize(find_affected_projects(catalog, last_run))
    affected_buffers = lookup_join(
        catalog.table(BUFFERS), affected_projects, ["project_id"], "left_semi"
    )
    totals = build_totals_update(tally(catalog, [LAYER], affected_buffers), [LAYER])

    def merge_updates(buffers: DataFrame) -> DataFrame:
        if previous_values:
            buffers = apply_updates(buffers, "buffer_id", previous_values)
        return apply_updates(buffers, "project_id", totals)

    period = [last_run.isoformat(), as_of.isoformat()]
    published = catalog.publish_projects(
        affected_projects, merge_updates, target.root, inspection_period=period
    )
    published = published.select("buffer_id", "project_id", *summary_cols)
    flagged = lookup_join(
        published, affected_projects.withColumn("affected", lit(True)), ["project_id"]
    )
    return flagged.select(
        "buffer_id", col("affected").isNotNull().alias("refreshed"), *summary_cols
    )


def find_affected_projects(catalog: Catalog, last_run: datetime) -> DataFrame:
    """Return project IDs whose buffers were edited or intersect a new or newly stale inspection."""
    settings = catalog.settings
    watermark = timestamp_literal(last_run)
    inspection_date = col("inspection_date")
    was_current = inspection_date >= timestamp_literal(
        years_before(last_run, settings.inspection_years)
    )
    became_stale = was_current & (
        inspection_date < timestamp_literal(settings.inspection_cutoff)
    )
    changed_inspections = catalog.layer(LAYER).filter(
        (col("loaded_at") > watermark) | became_stale
    )

    project_buffers = pooled_shapes(catalog)
    probes = materialize(sites(changed_inspections, "inspection_id"))
    if catalog.pieces:
        matches = ProbedLayer(catalog.cut_buffers, catalog.grid).join(probes)
        matched_buffers = project_buffers.join(
            matches.select("buffer_id").distinct(), "buffer_id", "left_semi"
        )
    else:
        matched_buffers = ProbedLayer(project_buffers, catalog.grid).join(probes)
    edited_buffers = catalog.table(BUFFERS).filter(col("edited_at") > watermark)
    return (
        matched_buffers.select("project_id")
        .union(edited_buffers.select("project_id").dropna())
        .distinct()
    )
