"""Helpers for reading corpus tables and passing input rows through an operator unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a directory on any file system that Spark supports."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def pack_rows(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add temporary columns without name clashes."""
    return df.select(struct("*").alias("row"), *_alias_columns(temp_columns))


def unpack_rows(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Expand the ``row`` struct and add ``new_columns``, replacing any of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return df.select(
        *(col("row").getField(name).alias(name) for name in names),
        *_alias_columns(new_columns),
    )


def utf8(text: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text).cast("binary"), lit(b""))


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
