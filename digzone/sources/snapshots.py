"""Versioned Parquet tables with atomic commits."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from digzone.sources.files import Folder, Journal

DEFAULT_PARTITION = "all"
PARQUET = "parquet"
# Column used to route rows to their partition directories on write.
PARTITION_COLUMN = "snapshot_part"


class SnapshotTable:
    """A table where each write goes to a new directory and is committed by a journal record.

    Overwriting Parquet in place exposes partial writes to readers and loses the old data if the job
    fails. Here a failed write leaves only an orphaned directory. Nothing is deleted: old versions
    remain available to active readers, and retention is left to the operator.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._journal = Journal(spark, f"{self.root}/_snapshots")

    @property
    def version(self) -> int:
        """The number of commits so far, or 0 if the table does not exist."""
        return len(self._journal)

    @property
    def properties(self) -> dict:
        """Table properties set by commits. Each persists until a later commit overwrites it."""
        return (self._journal.latest() or {}).get("properties", {})

    @property
    def parts(self) -> list[str]:
        """The partition names in the current snapshot."""
        return list(self._parts_without(()))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        snapshot = self._journal.latest()
        if snapshot is None:
            raise FileNotFoundError(f"No table has been published at {self.root}")
        paths = [
            f"{self.root}/{data_path}"
            for partition, data_path in snapshot["parts"].items()
            if partitions is None or partition in partitions
        ]
        reader = self.spark.read.schema(StructType.fromJson(snapshot["schema"]))
        return reader.load(paths, snapshot.get("format", PARQUET))

    def replace(self, df: DataFrame, **properties) -> DataFrame:
        """Overwrite the table with ``df``, and return the written data."""
        data_path = _new_data_path()
        df.write.parquet(f"{self.root}/{data_path}")
        self._publish(df.schema, {DEFAULT_PARTITION: data_path}, properties)
        return self.read()

    def replace_part(
        self, df: DataFrame, name: str, dropped: Collection[str] = (), **properties
    ) -> DataFrame:
        """Overwrite partition ``name`` with ``df``, and return the written data.

        Partitions in ``dropped`` are removed in the same commit. All others are preserved.
        """
        data_path = _new_data_path()
        df.write.parquet(f"{self.root}/{data_path}")
        self._publish(
            df.schema, self._parts_without(dropped) | {name: data_path}, properties
        )
        return self.read([name])

    def replace_parts(
        self, df: DataFrame, part: Column, dropped: Collection[str] = (), **properties
    ) -> None:
        """Overwrite only the partitions present in ``df``, as named by the string column ``part``.

        Existing data in the ``dropped`` partitions is removed even if ``df`` has no rows for them.
        Each partition is a directory, so there should be thousands of them at most.
        """
        new_partitions = _write_partitions(
            df.withColumn(PARTITION_COLUMN, part).hint("rebalance", PARTITION_COLUMN),
            self.root,
        )
        self._publish(
            df.schema, self._parts_without(dropped) | new_partitions, properties
        )

    @classmethod
    def replace_split(
        cls,
        df: DataFrame,
        root: str,
        table: Column,
        names: Collection[str],
        file_format: str = PARQUET,
        **options: str,
    ) -> list[SnapshotTable]:
        """Overwrite the tables ``names`` under ``root`` in one pass, routing rows by ``table``."""
        table_paths = _write_partitions(
            df.withColumn(PARTITION_COLUMN, table), root, file_format, **options
        )
        tables = [cls(df.sparkSession, f"{root}/{name}") for name in names]
        for name, target in zip(names, tables):
            partitions = (
                {DEFAULT_PARTITION: f"../{table_paths[name]}"}
                if name in table_paths
                else {}
            )
            target._publish(
                df.drop(PARTITION_COLUMN).schema, partitions, {}, file_format
            )
        return tables

    def _parts_without(self, excluded: Collection[str]) -> dict[str, str]:
        partitions = (self._journal.latest() or {}).get("parts", {})
        return {
            name: data_path
            for name, data_path in partitions.items()
            if name not in excluded
        }

    def _publish(
        self,
        schema: StructType,
        partitions: dict,
        properties: dict,
        file_format: str = PARQUET,
    ) -> None:
        self._journal.append(
            {
                "properties": self.properties | properties,
                "parts": partitions,
                "format": file_format,
                "schema": schema.jsonValue(),
            }
        )


def _new_data_path() -> str:
    return f"data/{uuid.uuid4().hex}"


def _write_partitions(
    df: DataFrame, root: str, file_format: str = PARQUET, **options: str
) -> dict[str, str]:
    """Write ``df`` partitioned by ``PARTITION_COLUMN``; return partition paths relative to ``root``."""
    data_path = _new_data_path()
    df.write.partitionBy(PARTITION_COLUMN).save(
        f"{root}/{data_path}", file_format, **options
    )
    names = Folder(df.sparkSession, f"{root}/{data_path}").names(
        f"{PARTITION_COLUMN}=*"
    )
    return {
        name.removeprefix(f"{PARTITION_COLUMN}="): f"{data_path}/{name}"
        for name in names
    }
