"""Forecast annual service calls for each project."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expm1,
    greatest,
    lit,
    log1p,
    regr_intercept,
    regr_slope,
    when,
)

from digzone.operators.lineage import materialize, scoped
from digzone.operators.spatial_join import sites
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources import views
from digzone.sources.catalog import Catalog, Source
from digzone.sources.views import PROJECT_KEY

# A call's weight is multiplied by this factor for each year of age.
YEARLY_DECAY = 0.8


@scoped
def forecast_project_calls(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    year: int | None = None,
) -> DataFrame:
    """Forecast each project's calls in ``year`` from earlier years, alongside the actual counts.

    A project's *level* is its exponentially smoothed annual call count. A single log-log regression
    of calls on level is fitted across all projects for the previous year, then applied to ``year``.
    ``year`` defaults to the last complete year, which backtests the method.
    """
    catalog = Catalog(spark, source, settings)
    year = year or catalog.settings.as_of.year - 1
    previous_col = f"calls_{year - 1}"
    actual_col = f"calls_{year}"
    measures = {
        previous_col: count_if(col("year") == year - 1),
        actual_col: count_if(col("year") == year),
        "previous_level": _smoothed_level_before(year - 1),
        "level": _smoothed_level_before(year),
    }
    calls = catalog.layer("work_requests").select(
        "request_id", F.year("request_date").alias("year"), "shape"
    )
    call_locations = sites(
        calls.filter(col("year") <= year).distinct(),
        "request_id",
        *(measure.alias(name) for name, measure in measures.items()),
    )
    totals = (
        views.join_projects_to_features(catalog, call_locations)
        .groupBy(PROJECT_KEY)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    history = materialize(
        views.projects(catalog).join(totals, PROJECT_KEY, "left").fillna(0)
    )

    target = log1p(previous_col)
    predictor = log1p("previous_level")
    # Round the coefficients so that floating-point summation order does not affect the forecast.
    coefficients = [
        F.round(regr_fn(target, predictor), 6)
        for regr_fn in (regr_slope, regr_intercept)
    ]
    slope, intercept = history.select(coefficients).first()
    if slope is None:
        slope, intercept = 1.0, 0.0
    forecast = greatest(expm1(intercept + slope * log1p("level")), lit(0.0))
    return history.select(
        *PROJECT_KEY, previous_col, actual_col, forecast.alias(f"forecast_{year}")
    )


def _smoothed_level_before(year: int) -> Column:
    """Return an exact decimal aggregate of the smoothed annual call count before ``year``."""
    years_back = year - 1 - col("year")
    weight = when(
        years_back >= 0, (1 - YEARLY_DECAY) * F.pow(lit(YEARLY_DECAY), years_back)
    )
    return F.sum(weight.cast("decimal(8, 6)"))
