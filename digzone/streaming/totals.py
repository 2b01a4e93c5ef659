"""Upsert micro-batches into a table at a cost that scales with the batch size.

Each batch is written as a separate part, and parts are merged by key on read. The newest parts are
periodically compacted, once their combined weight reaches that of the preceding part. Both the
number of times a row is rewritten and the number of parts read are therefore logarithmic.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from digzone.operators.lineage import scoped
from digzone.sources.snapshots import SnapshotTable
from digzone.streaming.runner import (
    StreamOptions,
    cached,
    for_each_batch,
    empty_dataframe,
    run_streams,
)

# Minimum number of parts that makes compaction worthwhile.
PARTS_PER_MERGE = 4


@dataclass(frozen=True)
class MergeRule:
    """Rule for merging rows by key. It is stored with the table so that readers can apply it.

    Attributes:
        keys: The key columns.
        combine: Maps each value column to the name of its aggregate function, such as ``sum``.
        derived: Maps each derived column to a SQL expression over the merged values.
    """

    keys: Sequence[str]
    combine: Mapping[str, str]
    derived: Mapping[str, str] = field(default_factory=dict)

    def merged(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in self.combine.items()
        )
        return df.groupBy(*self.keys).agg(*agg_exprs)

    def completed(self, merged_df: DataFrame) -> DataFrame:
        return merged_df.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in self.derived.items())
        )


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read the current state of a streaming upsert table, with one row per key."""
    table = SnapshotTable(spark, path)
    parts_df = table.read()
    rule = MergeRule(**table.properties["merge_rule"])
    return rule.completed(rule.merged(parts_df))


@dataclass(frozen=True)
class RunningTotals:
    """An upsert sink that merges each micro-batch into a table exactly once.

    The batch ID is committed atomically with the rows, so a batch that Spark replays after a
    restart is detected and skipped.

    Attributes:
        table: The table that stores the parts.
        prepare: Transforms a batch into rows with the columns that the rule expects.
        rule: The rule for merging those rows.
    """

    table: SnapshotTable
    prepare: Callable[[DataFrame], DataFrame]
    rule: MergeRule

    def follow(
        self,
        stream_df: DataFrame,
        options: StreamOptions,
        **extra_writers: DataStreamWriter,
    ) -> DataFrame:
        """Run the streaming upsert alongside any ``extra_writers`` and return the merged table."""
        run_streams(
            self.table.root,
            options,
            upsert=for_each_batch(stream_df, self.add),
            **extra_writers,
        )
        if not self.table.version:
            empty_df = self.prepare(
                empty_dataframe(stream_df.sparkSession, stream_df.schema)
            )
            return self.rule.completed(self.rule.merged(empty_df))
        return read_totals(stream_df.sparkSession, self.table.root)

    @scoped
    def add(self, batch_df: DataFrame, number: int) -> None:
        """Write a batch as a new part, then compact the newest parts if needed."""
        properties = self.table.properties
        if number <= properties.get("batch", -1):
            return
        with cached(self.rule.merged(self.prepare(batch_df))) as updates_df:
            part_weights = properties.get("part_weights", {}) | {
                f"batch-{number}": updates_df.count()
            }
            self.table.replace_part(
                updates_df,
                f"batch-{number}",
                batch=number,
                part_weights=part_weights,
                merge_rule=asdict(self.rule),
            )
        self._compact(part_weights)

    def _compact(self, part_weights: dict[str, int]) -> None:
        """Compact if needed, given each part's cumulative input row count, oldest part first."""
        part_names = list(part_weights)
        row_counts = list(part_weights.values())
        for start in range(len(part_names) - PARTS_PER_MERGE + 1):
            if row_counts[start] <= sum(row_counts[start + 1 :]):
                retained_weights = {
                    name: part_weights[name] for name in part_names[:start]
                }
                self.table.replace_part(
                    self.rule.merged(self.table.read(part_names[start:])),
                    part_names[-1],
                    dropped=part_names[start:],
                    part_weights=retained_weights
                    | {part_names[-1]: sum(row_counts[start:])},
                )
                return
