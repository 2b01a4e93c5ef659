"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from digzone.sources.schemas import SCHEMAS, SHAPE
from digzone.statements import render_statement

SRID = 2913


def shape(kind: str | None, *paths: Iterable[tuple], srid: int | None = SRID) -> dict:
    vertices = [[{"x": float(x), "y": float(y)} for x, y in path] for path in paths]
    return {"kind": kind, "srid": srid, "paths": vertices}


def point(x: float, y: float, srid: int | None = SRID) -> dict:
    return shape("point", [(x, y)], srid=srid)


def line(*vertices: tuple, srid: int | None = SRID) -> dict:
    return shape("line", vertices, srid=srid)


def ring(x1: float, y1: float, x2: float, y2: float) -> list[tuple]:
    return [(x1, y1), (x2, y1), (x2, y2), (x1, y2), (x1, y1)]


def box(x1: float, y1: float, x2: float, y2: float, srid: int | None = SRID) -> dict:
    return shape("polygon", ring(x1, y1, x2, y2), srid=srid)


def layer(
    spark: SparkSession, key_column: str, shapes: Sequence[dict | None]
) -> DataFrame:
    """Create a layer DataFrame with each shape's list index in ``key_column``."""
    return spark.createDataFrame(
        list(enumerate(shapes)), f"{key_column} bigint, shape {SHAPE.simpleString()}"
    )


def write_file(path: Path, table_name: str, records: Sequence[dict]) -> None:
    """Write records to Parquet using the table's schema, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all twelve tables and return their directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_file(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-7
) -> None:
    """Assert that rows match regardless of order, comparing floats within a tolerance."""

    def sort_key(row: tuple) -> list[str]:
        return [repr(value) for value in row if not isinstance(value, float)]

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-10, abs_tol=tolerance)
        return a == b

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_statement(
    result_df: DataFrame, data_dir: str, statement_name: str
) -> None:
    actual = result_df.toArrow()
    expected = run_sql(data_dir, render_statement(statement_name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(rows(actual), rows(expected))
