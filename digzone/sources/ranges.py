"""Range-partition a table by an integer key, so that updating a few keys is cheap."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx

from digzone.sources.snapshots import SnapshotTable

# Target rows per partition for small tables, and the maximum partition count for large ones.
ROWS_PER_RANGE, MOST_RANGES = 500, 1024
# Every read lists and opens each partition, and above 32 directories Spark launches a listing job.
# A table therefore exceeds FEW_RANGES partitions only once they reach ROWS_PER_FULL_RANGE rows.
FEW_RANGES, ROWS_PER_FULL_RANGE = 31, 50_000

# Partitions are named after their inclusive lower bound, so the names alone describe the layout.
FROM, WITHOUT_KEY = "from_", "without_key"
MIN_KEY = -(2**63)


class RangePartitionedTable:
    """A writer that range-partitions a ``SnapshotTable`` by the bigint column ``key``."""

    def __init__(self, table: SnapshotTable, key: str) -> None:
        self._table, self._key = table, key

    @property
    def is_laid_out(self) -> bool:
        """Whether the table's current version is range-partitioned."""
        names = self._table.parts
        return bool(names) and all(
            name.startswith((FROM, WITHOUT_KEY)) for name in names
        )

    def replace(self, df: DataFrame, **properties) -> DataFrame:
        """Overwrite the table with ``df`` in roughly equal-sized partitions, and return it."""
        fractions = [i / MOST_RANGES for i in range(MOST_RANGES)]
        quantiles_expr = percentile_approx(
            self._key, expr(f"array({str(fractions)[1:-1]})")
        )
        count, quantiles = df.agg(F.count(self._key), quantiles_expr).first()
        min_ranges = min(math.ceil(count / ROWS_PER_RANGE), FEW_RANGES)
        num_ranges = min(
            max(min_ranges, math.ceil(count / ROWS_PER_FULL_RANGE)), MOST_RANGES
        )
        lower_bounds = [
            quantiles[i * MOST_RANGES // num_ranges] for i in range(1, num_ranges)
        ]
        self._table.replace_parts(
            df, self._part(lower_bounds), self._table.parts, **properties
        )
        return self._table.read()

    def update(
        self, keys: DataFrame, transform: Callable[[DataFrame], DataFrame], **properties
    ) -> DataFrame:
        """Rewrite the partitions containing any of the ``keys``, and return the full table.

        ``transform`` receives the rows of those partitions and must not modify their keys. Other
        partitions are neither read nor written, and the update is committed atomically.
        """
        names = [name for name in self._table.parts if name != WITHOUT_KEY]
        partition_expr = self._part([int(name.removeprefix(FROM)) for name in names])
        affected = {
            name for (name,) in keys.select(partition_expr).distinct().collect()
        }
        self._table.replace_parts(
            transform(self._table.read(affected)),
            partition_expr,
            affected,
            **properties,
        )
        return self._table.read()

    def _part(self, lower_bounds: Sequence[int]) -> Column:
        """Build an expression that finds a row's partition name by binary search."""
        lower_bounds = sorted({MIN_KEY, *lower_bounds})
        bounds_sql = f"array({', '.join(f'{bound}L' for bound in lower_bounds)})"
        steps = ", ".join(
            str(1 << bit) for bit in reversed(range(len(lower_bounds).bit_length()))
        )
        search_sql = f"""aggregate(array({steps}), 0,
            (found, step) -> if(get({bounds_sql}, found + step) <= {self._key}, found + step, found),
            found -> get({bounds_sql}, found))"""
        return expr(
            f"if({self._key} IS NULL, '{WITHOUT_KEY}', concat('{FROM}', {search_sql}))"
        )
