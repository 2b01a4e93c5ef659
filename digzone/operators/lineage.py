"""Stages intermediate tables in the cluster's shared folder, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Staged tables that the innermost active ``scoped`` call is responsible for cleaning up.
_scope: ContextVar[list[_StagedTable] | None] = ContextVar("scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The application's own folder under ``spark.checkpoint.dir``.

    Without that setting only a local session may go on, in a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if folder is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="digzone-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def scoped[**P, R](job: Callable[P, R]) -> Callable[P, R]:
    """Decorate a job to delete the tables it stages, except those its result references.

    Referenced tables pass to the enclosing scoped call, if any. If the call fails or does not return
    a DataFrame, all its tables are deleted. Tables staged before the call are never affected.
    """

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        parent_scope = _scope.get()
        staged = []
        result = None
        token = _scope.set(staged)
        try:
            result = job(*args, **kwargs)
            return result
        finally:
            _scope.reset(token)
            referenced = (
                _find_referenced_tables(result, staged)
                if staged and isinstance(result, DataFrame)
                else []
            )
            for table in set(staged).difference(referenced):
                table.remove()
            if parent_scope is not None:
                parent_scope += referenced

    return wrapper


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back, for reuse or to truncate lineage.

    A written table gives later joins its actual size and allows column pruning. ``checkpoint()``
    would propagate the old plan's size estimate, which squares with every self-join in a loop.
    Inside a ``scoped`` call the table is kept as long as it is needed; otherwise it is never deleted.
    """
    return _StagedTable(df.sparkSession, "stage").filled(df, compression)


class LoopState:
    """Materializes the state of a loop, keeping only the latest iteration on disk."""

    def __init__(self) -> None:
        self._current: _StagedTable | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize the next state, invalidating the DataFrame returned by the previous call."""
        previous, self._current = self._current, _StagedTable(df.sparkSession, "pass")
        staged_df = self._current.filled(df)
        if previous:
            previous.remove()
        return staged_df


class _StagedTable:
    """A staged table that creates its own folder and can delete only that folder."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._folder = new_staging_path(spark, prefix)
        self.name = self._folder.rpartition("/")[2]
        if (staged := _scope.get()) is not None:
            staged.append(self)

    def filled(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Write ``df`` and read it back, aliased so the table can be identified in query plans."""
        df.write.parquet(self._folder, compression=compression)
        return self._spark.read.schema(df.schema).parquet(self._folder).alias(self.name)

    def remove(self) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def _find_referenced_tables(
    result: DataFrame, tables: list[_StagedTable]
) -> list[_StagedTable]:
    """Find tables in the analysed plan, as ``inputFiles`` misses subqueries and cached DataFrames."""
    plan = result._jdf.queryExecution().analyzed().toString()
    is_truncated = plan.endswith(" characters")
    return [table for table in tables if is_truncated or table.name in plan]
