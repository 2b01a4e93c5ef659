"""Connected components within groups, computed in bounded tiles without materializing pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from digzone.llm.batches import binary_to_numpy, iter_key_runs, rebatch_by_key
from digzone.llm.shingles import LinkPredicate
from digzone.operators.keyed import spread


def assign_tiles(
    members: DataFrame, n_unresolved_blocks: Column, n_core_blocks: Column
) -> DataFrame:
    """Replicate each member once for every ``tile`` it belongs to.

    A ``group`` has a core that is known to be connected, plus unresolved (``loose``) members. Both
    are hash-partitioned into blocks by ``id``, and a tile pairs an unresolved block with any other
    block. Every unresolved member is therefore compared with the whole group, while the core,
    however large, is never compared with itself.
    """
    is_unresolved = col("loose")
    member_hash = xxhash64("id", "group")
    n_blocks = n_unresolved_blocks + n_core_blocks
    block = when(is_unresolved, pmod(member_hash, n_unresolved_blocks)).otherwise(
        n_unresolved_blocks + pmod(member_hash, n_core_blocks)
    )
    partner_blocks = sequence(
        lit(0), when(is_unresolved, n_blocks).otherwise(n_unresolved_blocks) - 1
    )
    block_pair = least("block", "partner"), greatest("block", "partner")
    return (
        members.filter(n_unresolved_blocks > 0)
        .select("*", block.alias("block"), explode(partner_blocks).alias("partner"))
        .filter((col("block") != col("partner")) | (n_blocks == 1))
        .select(*members.columns, xxhash64("group", *block_pair).alias("tile"))
    )


def link_tiles(
    members: DataFrame,
    content_col: str,
    make_predicate: Callable[[np.ndarray, np.ndarray], LinkPredicate],
) -> DataFrame:
    """Return a spanning forest of the matches in each ``tile``, as ``a``-``b`` edges between ids.

    ``make_predicate`` receives the bytes of a tile's ``content_col`` and the members' offsets.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            (values, offsets), ids = (
                binary_to_numpy(batch[content_col]),
                batch["id"].to_numpy(),
            )
            root_ids = ids.copy()
            for start, end in iter_key_runs(batch["tile"].to_numpy()):
                if end - start > 1:
                    tile_offsets = offsets[start : end + 1]
                    predicate = make_predicate(
                        values[tile_offsets[0] : tile_offsets[-1]],
                        tile_offsets - tile_offsets[0],
                    )
                    root_ids[start:end] = ids[
                        start + find_component_roots(end - start, predicate)
                    ]
            yield pa.record_batch(
                {"a": ids[ids != root_ids], "b": root_ids[ids != root_ids]}
            )

    tiles = spread(
        members.select("tile", "id", content_col), "tile"
    ).sortWithinPartitions("tile", "id")
    return tiles.mapInArrow(find_edges, "a bigint, b bigint")


def find_component_roots(n_members: int, predicate: LinkPredicate) -> np.ndarray:
    """Return the lowest index in each member's connected component.

    Each member is compared only with unvisited members. This still finds every component, and a
    cluster of duplicates takes a single pass.
    """
    roots = np.arange(n_members)
    unvisited = np.arange(n_members)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_match = predicate(frontier.pop(), unvisited)
            if is_match.any():
                roots[unvisited[is_match]] = root
                frontier += unvisited[is_match].tolist()
                unvisited = unvisited[~is_match]
    return roots
