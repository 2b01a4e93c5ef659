"""Locate, validate and read the utility's tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from copy import copy
from dataclasses import dataclass, field
from datetime import datetime
from functools import cache, cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, xxhash64

from digzone.functions import shapes
from digzone.functions.times import month_may_end_after, timestamp_literal
from digzone.operators.grid import Grid
from digzone.operators.keyed import union_all
from digzone.operators.lineage import new_staging_path
from digzone.operators.pairing import TiledLayer
from digzone.session import run_concurrently
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources.boxes import has_boxes, build_pushdown_filter
from digzone.sources.files import Folder
from digzone.sources.pieces import PieceStore
from digzone.sources.ranges import RangePartitionedTable
from digzone.sources.schemas import BUFFERS, RELABELLED_TABLES, SCHEMAS, check_schema
from digzone.sources.snapshots import SnapshotTable


@dataclass(frozen=True)
class JdbcTable:
    """A table or view in a remote database.

    ``options`` are passed to Spark's JDBC source: credentials, and ``partitionColumn`` with its
    bounds to read a large table in parallel. Filters and projections are pushed down.
    """

    url: str = field(repr=False)
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        options = {"preferTimestampNTZ": "true", **self.options}
        return (
            spark.read.format("jdbc")
            .options(url=self.url, dbtable=self.table, **options)
            .load()
        )


@dataclass(frozen=True)
class Locations:
    """Table locations: ``<root>/<name>.parquet``, unless overridden in ``elsewhere``.

    A location is a Parquet file or directory; an override may also be a ``JdbcTable``. Once a job
    has published a snapshot table in a directory, reads of that location return its latest snapshot.
    """

    root: str
    elsewhere: Mapping[str, str | JdbcTable] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.elsewhere) - set(SCHEMAS)):
            raise ValueError(f"Unknown tables: {', '.join(unknown)}")

    def of(self, table: str) -> str | JdbcTable:
        return self.elsewhere.get(table, f"{self.root.rstrip('/')}/{table}.parquet")


# The input to every job: a root directory containing all tables, or per-table locations.
Source = str | Locations

# Struct column that carries the buffer table's undeclared columns through a refresh.
EXTRA_COLUMNS_FIELD = "further_columns"
# Monthly partition column for service calls.
CALL_MONTH = "request_month"


class Catalog:
    """The tables and settings for one run. Each table is validated and its files listed only once.

    With a persistent ``output``, tiled layers are cached there (``pieces``) for later runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        settings: Settings = EXTRACT_SETTINGS,
        output: str | None = None,
    ) -> None:
        self.spark = spark
        self.locations = (
            source if isinstance(source, Locations) else Locations(str(source))
        )
        self.settings = settings.pinned()
        self.grid = Grid(settings.cell_size)
        self.pieces = (
            PieceStore(spark, f"{output}/_pieces", self.grid) if output else None
        )
        self._opened: dict[str, DataFrame] = {}
        self._is_near: Callable[[], Column] | None = None

    def around(self, zones: DataFrame, margin: float = 0.0) -> Catalog:
        """Return a catalog for jobs that only need geometries within ``margin`` of ``zones``.

        The filter is pushed down to layers stored with bounding boxes. Others are read in full.
        """
        filtered_catalog = copy(self)
        filtered_catalog._is_near = cache(
            lambda: build_pushdown_filter(zones, self.grid, margin)
        )
        return filtered_catalog

    @cached_property
    def cut_buffers(self) -> TiledLayer:
        """The tiled buffer geometries, keyed by ``buffer_id``. Requires the ``pieces`` cache."""
        return self.pieces.zones(BUFFERS, self.whole_table(BUFFERS), "buffer_id")

    def table(self, name: str) -> DataFrame:
        """Read a table's declared columns. Raise ``SchemaError`` if any is missing or mistyped."""
        return self._declared(name, self.whole_table(name))

    def whole_table(self, name: str) -> DataFrame:
        """Read and validate a table like ``table``, but include any undeclared columns."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def table_to_update(self, name: str) -> DataFrame:
        """Read a table, packing undeclared columns into a struct to avoid name collisions."""
        return _select_for_update(name, self.whole_table(name))

    def publish(
        self, name: str, updated_df: DataFrame, output: str | None, **properties
    ) -> DataFrame:
        """Publish an updated ``table_to_update`` result, restoring all columns in their stored order.

        With a persistent ``output``, the buffer table is range-partitioned by project id.
        """
        df = self._as_stored(name, updated_df)
        target = self.output_table(output)
        writer = (
            RangePartitionedTable(target, "project_id")
            if output and name == BUFFERS
            else target
        )
        return writer.replace(df, **self.settings.as_record() | properties)

    def publish_projects(
        self,
        project_ids: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        output: str,
        **properties,
    ) -> DataFrame:
        """Apply a ``transform`` that only affects buffers in ``project_ids`` and publish the result.

        If the buffers are read from ``output``, only partitions containing those ids are rewritten.
        """
        partitioned_table = RangePartitionedTable(
            self.output_table(output), "project_id"
        )
        if not (self.is_stored_at(BUFFERS, output) and partitioned_table.is_laid_out):
            updated_df = transform(self.table_to_update(BUFFERS))
            return self.publish(BUFFERS, updated_df, output, **properties)

        def apply_transform(df: DataFrame) -> DataFrame:
            return self._as_stored(BUFFERS, transform(_select_for_update(BUFFERS, df)))

        return partitioned_table.update(
            project_ids, apply_transform, **self.settings.as_record() | properties
        )

    def is_stored_at(self, name: str, path: str) -> bool:
        """Return whether the table is read from ``path``."""
        location = self.locations.of(name)
        return (
            not isinstance(location, JdbcTable)
            and Folder(self.spark, location).address == Folder(self.spark, path).address
        )

    def layer(self, name: str) -> DataFrame:
        """Read a spatial table, assigning the district's SRID if the source SRID is unreliable."""
        return (
            self.relabel(self.table(name))
            if name in RELABELLED_TABLES
            else self.table(name)
        )

    def calls_after(self, cutoff: datetime) -> DataFrame:
        """Return the layer of calls dated after ``cutoff``, pruning earlier monthly partitions."""
        calls = self.whole_table("work_requests")
        if (CALL_MONTH, "string") in calls.dtypes and _is_partition_column(
            calls, CALL_MONTH
        ):
            calls = calls.filter(month_may_end_after(col(CALL_MONTH), cutoff))
        recent_calls = calls.filter(col("request_date") > timestamp_literal(cutoff))
        return self.relabel(self._declared("work_requests", recent_calls))

    def relabel(self, layer: DataFrame) -> DataFrame:
        return layer.withColumn("shape", shapes.with_srid(self.settings.srid))

    def check(self, names: Iterable[str] = SCHEMAS) -> None:
        """Open and validate tables concurrently, so a job fails fast before writing anything."""
        run_concurrently(
            self.spark, self.whole_table, sorted(set(names) - set(self._opened))
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet table as a stream of existing and newly arriving files."""
        path = self.locations.of(name)
        if isinstance(path, JdbcTable) or SnapshotTable(self.spark, path).version:
            raise ValueError(f"{name} must be plain Parquet files to be streamed")
        if self.spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles():
            self.table(name)
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source needs a directory or a glob. Using a glob also supports single files.
        parent, separator, basename = path.rstrip("/").rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{basename}}}")

    def fingerprints(self, names: Iterable[str] = SCHEMAS) -> dict[str, str]:
        """Return a change-detection fingerprint for each table that has content.

        File tables are hashed by path, size and modification time; database tables by their rows.
        """

        def compute_hashes(name: str) -> DataFrame:
            df = self.table(name)
            if files := [unquote(file) for file in df.inputFiles()]:
                df = self.spark.read.format("binaryFile").load(files).drop("content")
            row_hash = xxhash64(to_json(struct("*"))).cast("decimal(20, 0)")
            return df.select(lit(name).alias("name"), row_hash.alias("mark"))

        checksums = (
            union_all(map(compute_hashes, names))
            .groupBy("name")
            .agg(F.sum("mark").cast("string"))
        )
        return dict(checksums.collect())

    def output_folder(self, output: str | None) -> str:
        """Return the job's output path, defaulting to a new path in the shared staging directory."""
        return (
            str(output).rstrip("/")
            if output
            else new_staging_path(self.spark, "output")
        )

    def output_table(self, output: str | None) -> SnapshotTable:
        return SnapshotTable(self.spark, self.output_folder(output))

    def _declared(self, name: str, df: DataFrame) -> DataFrame:
        if self._is_near and has_boxes(df):
            df = df.filter(self._is_near())
        declared_columns = SCHEMAS[name].names
        return (
            df if df.columns == declared_columns else df.selectExpr(*declared_columns)
        )

    def _as_stored(self, name: str, updated_df: DataFrame) -> DataFrame:
        columns = (
            f"{'' if column.lower() in SCHEMAS[name].names else f'{EXTRA_COLUMNS_FIELD}.'}{_quote_identifier(column)}"
            for column in self.whole_table(name).columns
        )
        return updated_df.selectExpr(*columns)

    def _open(self, name: str) -> DataFrame:
        location = self.locations.of(name)
        if isinstance(location, JdbcTable):
            df = location.read(self.spark)
        elif (snapshot_table := SnapshotTable(self.spark, location)).version:
            df = snapshot_table.read()
        else:
            df = self.spark.read.parquet(location)
        check_schema(name, df.schema)
        return df


def _select_for_update(name: str, df: DataFrame) -> DataFrame:
    columns = list(SCHEMAS[name].names)
    if extra_columns := [
        _quote_identifier(column)
        for column in df.columns
        if column.lower() not in columns
    ]:
        columns.append(f"struct({', '.join(extra_columns)}) AS {EXTRA_COLUMNS_FIELD}")
    return df if df.columns == columns else df.selectExpr(*columns)


def _is_partition_column(df: DataFrame, column: str) -> bool:
    return all(f"/{column}=" in file for file in df.inputFiles())


def _quote_identifier(column: str) -> str:
    return f"`{column.replace('`', '``')}`"
