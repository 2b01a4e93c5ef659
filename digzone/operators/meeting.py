"""Determines which shapes intersect, from the pairs of their pieces that share a grid cell.

Two shapes intersect if any of their segments do, or if a path of one starts inside the other.
Pieces with disjoint bounding boxes cannot intersect, and comparisons alone determine whether one
lies left of the other's start point. Only chains whose boxes intersect are exploded into segments,
one side at a time. The remaining pairs go through an exact orientation test.

A pair's columns are prefixed with ``l_`` and ``r_``. ``path`` is the number of the path that a
piece starts in this cell if the other piece belongs to a ring, and -1 otherwise. ``flipped`` is the
other piece's contribution to that start point's ray-crossing parity to the left of the cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digzone.functions import planar
from digzone.functions.orientation import exact_orientations
from digzone.functions.planar import Segment
from digzone.operators.grid import Grid

_PIECE = {"l": Segment.named("l_"), "r": Segment.named("r_")}
_OTHER_SIDE = {"l": "r", "r": "l"}

_BOXES_INTERSECT = planar.boxes_intersect(_PIECE["l"].box, _PIECE["r"].box)
_HAS_DISTANT_CROSSING = " OR ".join(
    f"{side}_path >= 0 AND {side}_flipped !="
    f" ({planar.spans_y(_PIECE[other], f'{side}_y1')} AND {other}_x1 < {side}_x1)"
    for side, other in _OTHER_SIDE.items()
)


def meeting_shapes(
    pairs: DataFrame, keys: list[str], grid: Grid, chained: bool = True
) -> DataFrame:
    """Aggregate piece pairs to one row per pair of intersecting shapes, with an ``edges_meet`` flag.

    The pieces are aliased ``l`` and ``r``, and are either chains or single segments.
    """
    # Filtering with a generator stops the optimiser from inlining expressions into the predicate.
    candidate_filter = f"explode(if({_BOXES_INTERSECT}, array(true), if({_HAS_DISTANT_CROSSING}, array(false), NULL)))"
    candidates = segment_pairs(pairs, keys, grid, chained).selectExpr(
        "*", f"{candidate_filter} AS is_near"
    )

    cases = [
        (_PIECE[_OTHER_SIDE[side]], point)
        for side, piece in _PIECE.items()
        for point in (piece.start, piece.end)
    ]
    if grid.on_lattice:
        orientations = [planar.side(*case) for case in cases]
    else:
        candidates = candidates.selectExpr("*", f"{exact_orientations(cases)} AS sides")
        orientations = [f"get(sides, {i})" for i in range(len(cases))]

    def starts_inside(side: str, orientation: str) -> str:
        edge = _PIECE[_OTHER_SIDE[side]]
        crosses = (
            f"{planar.spans_y(edge, f'{side}_y1')} AND {orientation} * {edge.dy} < 0D"
        )
        flips_parity = f"{side}_path >= 0 AND {side}_flipped != ({crosses})"
        return f"{crossing_parity_hash(flips_parity, f'{side}_path')} != 0L"

    segments_intersect = "is_near AND {} * {} <= 0D AND {} * {} <= 0D".format(
        *orientations
    )
    is_enclosed = f"{starts_inside('l', orientations[0])} OR {starts_inside('r', orientations[2])}"
    return (
        candidates.groupBy(keys)
        .agg(
            F.expr(f"bool_or({segments_intersect}) AS edges_meet"),
            F.expr(f"{is_enclosed} AS enclosed"),
        )
        .filter("edges_meet OR enclosed")
        .drop("enclosed")
    )


def crossing_parity_hash(flips_parity: str, path_no: str) -> str:
    """Return a SQL aggregate that is non-zero if any path's start point has odd crossing parity.

    Each crossing XORs in a 64-bit hash of its path number, so even counts cancel. The hashes of a
    shape's first 60 paths cannot cancel each other; beyond that the probability is one in 2**64.
    """
    return f"bit_xor(if({flips_parity}, xxhash64({path_no}), 0L))"


def segment_pairs(
    pairs: DataFrame, keys: list[str], grid: Grid, chained: bool = True
) -> DataFrame:
    """Return the candidate segment pairs that remain after filtering chains by bounding box."""
    array_columns = ["xs", "ys"] if chained else []
    columns = []
    for side, other in _OTHER_SIDE.items():
        columns += [
            f"{side}.{name} AS {side}_{name}"
            for name in [*Segment._fields, *array_columns]
        ]
        columns += [
            f"if({side}.starts_path AND {other}.on_ring, {side}.path_no, -1) AS {side}_path",
            f"{grid.flips_at_border(f'{other}.', f'{side}.y1')} AS {side}_flipped",
        ]
    candidates = pairs.selectExpr(*keys, *columns).filter(
        f"{_BOXES_INTERSECT} OR {_HAS_DISTANT_CROSSING}"
    )
    return (
        _opened(_opened(candidates, "l", "true"), "r", _HAS_DISTANT_CROSSING)
        if chained
        else candidates
    )


def _opened(df: DataFrame, side: str, keep_if_disjoint: str) -> DataFrame:
    """Explode one side's chain into segments if the boxes intersect, else emit at most one row."""
    placeholder = "array(double(NULL))"
    end_xs = f"if({_BOXES_INTERSECT}, coalesce({side}_xs, {placeholder}), if({keep_if_disjoint}, {placeholder}, NULL))"
    column_exprs = {
        f"{side}_x1": f"coalesce(get({side}_xs, step - 1), {side}_x1)",
        f"{side}_y1": f"coalesce(get({side}_ys, step - 1), {side}_y1)",
        f"{side}_x2": f"coalesce(head_x, {side}_x2)",
        f"{side}_y2": f"coalesce(get({side}_ys, if(head_x IS NULL, -1, step)), {side}_y2)",
        f"{side}_path": f"if(step = 0, {side}_path, -1)",
        f"{_OTHER_SIDE[side]}_flipped": f"step = 0 AND {_OTHER_SIDE[side]}_flipped",
    }
    return df.selectExpr("*", f"posexplode({end_xs}) AS (step, head_x)").selectExpr(
        f"* EXCEPT (step, head_x, {', '.join(column_exprs)})",
        *(f"{expr} AS {name}" for name, expr in column_exprs.items()),
    )
