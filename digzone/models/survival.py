"""Survival analysis of the time until a pipe's first severe defect is found."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, expr, product, year

from digzone.functions.codes import (
    LEAST_SEVERE_GRADE,
    worst_defect_grade,
    material_label,
)
from digzone.functions.times import timestamp_literal
from digzone.operators.lineage import scoped
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources import views
from digzone.sources.catalog import Catalog, Source
from digzone.sources.views import PIPE_KEY


@scoped
def pipe_survival_by_material(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve over pipe age for each network and material.

    A pipe fails at its first inspection with a severe defect, and is otherwise censored at its last
    inspection. Only graded inspections from its installation year up to the as-of time are used.
    """
    catalog = Catalog(spark, source, settings)
    # Aggregate to one row per pipe and year, regardless of how often it was inspected.
    yearly_findings = (
        views.union_networks(catalog, "inspections")
        .filter(worst_defect_grade().isNotNull())
        .filter(col("inspection_date") <= timestamp_literal(catalog.settings.as_of))
        .groupBy(*PIPE_KEY, year("inspection_date").alias("year"))
        .agg(bool_or(worst_defect_grade() >= LEAST_SEVERE_GRADE).alias("is_severe"))
    )
    pipes = views.union_networks(catalog, "lines").filter("install_year > 0")
    lifetimes = (
        pipes.select(*PIPE_KEY, "install_year", material_label().alias("material"))
        .join(yearly_findings, PIPE_KEY)
        .filter("year >= install_year")
        .groupBy(*PIPE_KEY, "material", "install_year")
        .agg(
            expr("min(if(is_severe, year, NULL)) AS failed_in"),
            F.max("year").alias("seen_in"),
        )
        .withColumn("age_years", expr("coalesce(failed_in, seen_in) - install_year"))
    )
    cohort_window = Window.partitionBy("network", "material")
    survival = product(expr("1 - failed / at_risk")).over(
        cohort_window.orderBy("age_years")
    )
    return (
        lifetimes.groupBy("network", "material", "age_years")
        .agg(count("failed_in").alias("failed"), count("*").alias("pipes"))
        .withColumn(
            "at_risk", F.sum("pipes").over(cohort_window.orderBy(desc("age_years")))
        )
        .select(
            "network",
            "material",
            "age_years",
            "at_risk",
            "failed",
            expr("pipes - failed AS censored"),
            survival.alias("survival"),
        )
    )
