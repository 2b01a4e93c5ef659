"""Standardize the spelling of manually entered codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, when

from digzone.operators.keyed import lookup_join, union_all
from digzone.operators.lineage import materialize, scoped
from digzone.operators.ranking import argmax_label
from digzone.session import run_concurrently
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources import views
from digzone.sources.catalog import Catalog, Source
from digzone.sources.schemas import SCHEMAS

CODE_COLUMNS = (
    "project_type",
    "is_capital_project",
    "maintenance",
    "material",
    "line_type",
    "structure_type",
    "line_of_business",
    "priority",
)
# The code columns of each table that has any.
CODED_TABLES = {
    table: columns
    for table, schema in SCHEMAS.items()
    if (columns := [name for name in schema.names if name in CODE_COLUMNS])
}


@scoped
def standardize_hand_typed_codes(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Standardize codes that differ only in case or surrounding spaces, so they group together.

    The standard spelling is the one the refresh expects, or else the most frequent across all
    columns of the same name. Each table with codes is written in full to ``<output>/<table>``,
    otherwise unchanged. Returns every stored value with its standard value and row count.
    """
    catalog = Catalog(spark, source, settings)
    catalog.check(CODED_TABLES)
    folder = catalog.output_folder(output)
    value_counts = materialize(_count_stored_values(catalog))
    report = materialize(
        lookup_join(
            value_counts,
            _choose_standard_values(value_counts, settings),
            ["column_name", "code"],
        ).select(
            "table_name", "column_name", "stored_value", "standard_value", "row_count"
        )
    )

    def publish_table(table: str) -> None:
        df = catalog.table_to_update(table)
        changes = report.filter(col("table_name") == table).filter(
            "stored_value != standard_value"
        )
        for column in CODED_TABLES[table]:
            replacements = changes.filter(col("column_name") == column)
            replacements = replacements.selectExpr(
                f"stored_value AS {column}", "standard_value"
            )
            standard_value = coalesce("standard_value", column)
            df = (
                lookup_join(df, replacements, [column])
                .withColumn(column, standard_value)
                .drop("standard_value")
            )
        catalog.publish(table, df, f"{folder}/{table}")

    run_concurrently(spark, publish_table, CODED_TABLES)
    return report


def _count_stored_values(catalog: Catalog) -> DataFrame:
    unpivoted = union_all(
        catalog.table(table)
        .unpivot([], columns, "column_name", "stored_value")
        .withColumn("table_name", lit(table))
        for table, columns in CODED_TABLES.items()
    )
    value_counts = unpivoted.groupBy(unpivoted.columns).agg(
        count("*").alias("row_count")
    )
    return value_counts.selectExpr(
        "*", "trim(stored_value) AS spelling", "lower(spelling) AS code"
    )


def _choose_standard_values(value_counts: DataFrame, settings: Settings) -> DataFrame:
    """Choose each code's ``standard_value``. Frequency ties go to the spelling that sorts first."""
    expected_spellings = {
        "project_type": (
            settings.county_type.strip(" "),
            settings.storm_type.strip(" "),
        ),
        "is_capital_project": (views.CAPITAL,),
        "line_type": (views.FORCE_MAIN,),
        "structure_type": (views.PUMP_STATION,),
        "line_of_business": views.BUSINESS_LINES.values(),
        "priority": (views.HIGH_PRIORITY, views.LOW_PRIORITY),
    }
    overrides = (
        when(
            (col("column_name") == column) & (col("code") == lower(lit(spelling))),
            spelling,
        )
        for column, spellings in expected_spellings.items()
        for spelling in spellings
    )
    most_frequent = argmax_label(col("row_count"), col("spelling"))["label"]
    return (
        value_counts.groupBy("column_name", "code", "spelling")
        .agg(F.sum("row_count").alias("row_count"))
        .groupBy("column_name", "code")
        .agg(coalesce(*overrides, most_frequent).alias("standard_value"))
    )
