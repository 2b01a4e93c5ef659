"""Cache tiled layers between runs, bucketed by grid cell.

Tiling a layer and shuffling its tiles dominates the cost of a spatial join, and most layers do not
change between refreshes. Spark joins a bucketed table without shuffling it, so later runs shuffle
only the buffers. Buffer tiles are also cached until their geometries change.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import size, transform, xxhash64

from digzone.functions import shapes
from digzone.operators.crowds import HotCells
from digzone.operators.grid import Grid
from digzone.operators.lineage import scoped
from digzone.operators.pairing import SALTED_CELL_KEY, TiledLayer, JoinStrategy
from digzone.sources.files import Folder, Journal

log = logging.getLogger(__name__)

# Increment whenever the tile schema changes, to invalidate cached tiles.
LAYOUT_VERSION = 1
# Spark only recognizes matching bucketing across a union if the key columns are renamed.
BUCKET_COLUMNS = {f"bucket_{name}": name for name in SALTED_CELL_KEY}


class PieceStore:
    """A persistent tile cache keyed by layer name, with one bucket per shuffle partition.

    A layer's tiles are committed only after they are fully written. As in ``SnapshotTable``, older
    versions are retained for active readers.
    """

    def __init__(self, spark: SparkSession, path: str, grid: Grid) -> None:
        self._spark = spark
        self._folder = Folder(spark, path).address
        self._grid = grid
        limit_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        self._buckets = min(int(spark.conf.get(key)) for key in limit_keys)

    def layer(
        self, name: str, version: Mapping, build_df: Callable[[], DataFrame]
    ) -> TiledLayer:
        """Return a tiled layer for the right side of a join, tiling it only on a cache miss.

        ``version`` holds JSON values and must change whenever the result of ``build_df`` would.
        That result is read several times, so materialize it if it is expensive to compute.
        """
        record = self._current(name, version, build_df, bucketed=True)
        tiles = self._read_buckets(record)
        hot_cells = HotCells(record["crowds"])
        return TiledLayer(
            tiles, self._read_vast(record), record["on_lattice"], hot_cells
        )

    def zones(self, name: str, df: DataFrame, key: str) -> TiledLayer:
        """Return the tiled geometries of ``df`` and their unique ``key`` for the left side of a join.

        The cache is versioned by content hash, so changes to other columns do not invalidate it.
        """
        df = df.select(key, "shape")
        # Include path lengths, because hashing nested arrays ignores the boundaries between them.
        row_hash = xxhash64(
            key, "shape", transform("shape.paths", lambda path: size(path))
        )
        checksum = F.sum(row_hash.cast("decimal(20, 0)")).cast("string")
        version = {
            "key": key,
            "shapes": df.filter(shapes.is_georeferenced()).agg(checksum).first()[0],
        }
        record = self._current(name, version, lambda: df, bucketed=False)
        reader = self._spark.read.schema(record["columns"])
        hot_cells = HotCells(record["crowds"])
        tiles = reader.parquet(f"{self._folder}/{record['place']}/pieces")
        return TiledLayer(
            tiles, self._read_vast(record), record["on_lattice"], crowds=hot_cells
        )

    def version(self, name: str) -> Mapping:
        """Return the version of a layer's cached tiles, or an empty mapping if there are none."""
        return (self._journal(name).latest() or {}).get("version", {})

    def has_layer(self, name: str, version: Mapping) -> bool:
        """Return whether calling ``layer`` with this version would hit the cache."""
        return self.version(name) == self._wanted(version, bucketed=True)

    def _wanted(self, version: Mapping, bucketed: bool) -> dict:
        num_buckets = self._buckets if bucketed else None
        return {
            **version,
            "layout": LAYOUT_VERSION,
            "cell": self._grid.size,
            "buckets": num_buckets,
        }

    def _journal(self, name: str) -> Journal:
        return Journal(self._spark, f"{self._folder}/{name}/_records")

    def _current(
        self,
        name: str,
        version: Mapping,
        build_df: Callable[[], DataFrame],
        bucketed: bool,
    ) -> dict:
        journal = self._journal(name)
        expected_version = self._wanted(version, bucketed)
        record = journal.latest()
        if record is None or record["version"] != expected_version:
            log.info("Cutting the layer %s, which has no current pieces", name)
            relative_path = f"{name}/{uuid.uuid4().hex}"
            record = {
                "version": expected_version,
                **self._write(relative_path, build_df, bucketed),
            }
            journal.append(record)
        return record

    @scoped
    def _write(
        self, relative_path: str, build_df: Callable[[], DataFrame], bucketed: bool
    ) -> dict:
        tiled = JoinStrategy(self._grid).cut_left(build_df())
        path = f"{self._folder}/{relative_path}/pieces"
        tiles = tiled.pieces.filter("srid IS NOT NULL")
        if bucketed:
            renames = {
                name: stored_name for stored_name, name in BUCKET_COLUMNS.items()
            }
            tiles = tiled.crowds.dealt(tiles).withColumnsRenamed(renames)
            with self._table_name() as table:
                writer = tiles.repartition(self._buckets, *BUCKET_COLUMNS).write
                writer = writer.bucketBy(self._buckets, *BUCKET_COLUMNS).sortBy(
                    *BUCKET_COLUMNS
                )
                writer.saveAsTable(table, "parquet", path=path)
        else:
            tiles.write.parquet(path)
        if tiled.vast is not None:
            tiled.vast.write.parquet(f"{self._folder}/{relative_path}/vast")
        return {
            "place": relative_path,
            "columns": ", ".join(f"{name} {dtype}" for name, dtype in tiles.dtypes),
            "has_vast": tiled.vast is not None,
            "on_lattice": tiled.on_lattice,
            "crowds": tiled.crowds.cells,
        }

    def _read_buckets(self, record: Mapping) -> DataFrame:
        path = f"{self._folder}/{record['place']}"
        bucket_key = ", ".join(BUCKET_COLUMNS)
        location = f"{path}/pieces".replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({record['columns']}) USING parquet CLUSTERED BY ({bucket_key})"
                f" SORTED BY ({bucket_key}) INTO {self._buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table).withColumnsRenamed(BUCKET_COLUMNS)

    def _read_vast(self, record: Mapping) -> DataFrame | None:
        path = f"{self._folder}/{record['place']}/vast"
        return self._spark.read.parquet(path) if record["has_vast"] else None

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only supports bucketing for catalog tables. Dropping an external table keeps its files.
        """
        name = f"digzone_pieces_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
