"""Hilbert curve indexing, which preserves locality: consecutive indexes are adjacent cells."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Each step consumes STEP_BITS bits of both coordinates with one state table lookup.
STEP_BITS, STEPS = 4, 7
GRID_SIZE = 1 << (STEP_BITS * STEPS)


def hilbert_index(cell_x: str, cell_y: str) -> Column:
    """Return a cell's zero-based Hilbert index. Coordinates must be bigints below ``GRID_SIZE``."""
    digits = [
        f"(shiftright({axis}, shift) & {(1 << STEP_BITS) - 1})"
        for axis in (cell_x, cell_y)
    ]
    table_index = (
        f"(walked & 3) << {2 * STEP_BITS} | {digits[0]} << {STEP_BITS} | {digits[1]}"
    )
    transition = (
        f"get(array({', '.join(map(str, _build_state_table()))}), int({table_index}))"
    )
    return expr(f"""aggregate(sequence({STEP_BITS * (STEPS - 1)}, 0, -{STEP_BITS}), 0L,
            (walked, shift) -> shiftright(walked, 2) << {2 * STEP_BITS + 2} | {transition},
            walked -> shiftright(walked, 2))""")


def _build_state_table() -> list[int]:
    """Build the lookup from (orientation, x digit, y digit) to (curve offset, next orientation).

    An orientation is two bits: whether the axes are swapped, and whether both are mirrored.
    """
    table = []
    for swapped, mirrored, x, y in product(
        (0, 1), (0, 1), *[range(1 << STEP_BITS)] * 2
    ):
        offset = 0
        for bit in reversed(range(STEP_BITS)):
            rx, ry = (
                (axis >> bit & 1) ^ mirrored for axis in ((y, x) if swapped else (x, y))
            )
            offset = offset << 2 | (3 * rx) ^ ry
            if not ry:
                swapped, mirrored = swapped ^ 1, mirrored ^ rx
        table.append(offset << 2 | swapped << 1 | mirrored)
    return table
