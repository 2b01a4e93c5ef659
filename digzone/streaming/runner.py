"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

POLL_SECONDS = 1


@dataclass(frozen=True)
class StreamOptions:
    """Execution options for a stream. They do not affect its final result.

    Attributes:
        files_per_batch: Maximum files per table in each micro-batch; all available files if None.
        interval: Trigger interval, such as ``"1 minute"``, for a stream that runs indefinitely.
            If None, process the available data and stop.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def run_streams(
    output_dir: str, options: StreamOptions, **writers: DataStreamWriter
) -> None:
    """Run the writers concurrently until all terminate. If one fails, stop the others."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    active_queries = []
    try:
        for name, writer in writers.items():
            writer = writer.option(
                "checkpointLocation", f"{output_dir}/_checkpoints/{name}"
            )
            active_queries.append(writer.trigger(**trigger).start())
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()


def build_append_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Build a Parquet append writer. Spark's file sink log guarantees exactly-once output."""
    return stream_df.writeStream.format("parquet").option("path", path)


def read_appended(stream_df: DataFrame, path: str) -> DataFrame:
    """Read the rows of ``stream_df`` written so far by its ``build_append_writer`` sink."""
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def for_each_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls ``handler`` with each batch, bound to the main session, and its ID.

    The batch is fully materialised first, because streaming state only advances once that happens
    and ``handler`` may skip a batch. A stateful stream also runs in its own session, without the
    adaptive query execution that joins rely on to split skewed cells. A union inherits the session
    of its first DataFrame, which moves the batch back to the main session.
    """
    empty_df = empty_dataframe(stream_df.sparkSession, stream_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_df.count()
            handler(empty_df.union(batch_df), batch_id)

    return stream_df.writeStream.foreachBatch(process_batch)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit, so cached batches do not accumulate."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimiser recognises as an empty relation."""
    return spark.read.schema(schema).parquet().limit(0)
