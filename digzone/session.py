"""A Spark session tuned for the jobs. Their results do not depend on this configuration."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONFIG = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that adds an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Segment rows are highly repetitive and compress far better with Zstandard than with LZ4.
    "spark.io.compression.codec": "zstd",
    # Segment joins are compute-heavy for their size, so small partitions still get their own tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Inferring constraints from spatial predicates, and printing them in full, only slows planning.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Streaming state holds every record id seen so far, which outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Most jobs generate the same geometry code, which is slow to compile, so cache it across jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # With a class loader per session, every class lookup by the compiler is a remote request.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows planning severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under spark-submit."""
    builder = SparkSession.builder.appName("digzone").config(
        map={**CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run independent Spark actions concurrently, so small ones do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
