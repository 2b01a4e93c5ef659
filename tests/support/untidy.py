"""Random test tables covering edge cases. All names and records are synthetic.

Vertices lie on a coarse lattice around the origin that includes grid cell boundaries, so touching
shapes, shared edges and ties are common. Any layer can contain any geometry type.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable
from datetime import datetime, timedelta

from digzone.sources.schemas import LONG, SUMMARY_COLUMNS, TEXT, TIME
from tests.support.tables import SRID, ring, shape

GRID_STEP = 32

INVALID_PATHS = [
    None,
    [],
    [[]],
    [[{"x": 0.0, "y": 0.0}], None],
    [[{"x": 0.0, "y": 0.0}, None]],
    [[{"x": 0.0, "y": 0.0}, {"x": None, "y": 5.0}]],
    [[{"x": 0.0, "y": 0.0}, {"x": 5.0, "y": math.nan}]],
    [[{"x": -math.inf, "y": 0.0}]],
]

# Job cutoff dates, a leap day, and a time in the DST gap of some time zones.
BOUNDARY_DATES = [
    datetime(2019, 1, 15),
    datetime(2018, 12, 15),
    datetime(2023, 12, 15),
    datetime(2024, 1, 15),
    datetime(2023, 1, 15),
    datetime(2020, 2, 29),
    datetime(2015, 2, 28),
    datetime(2022, 3, 13, 2, 30),
]
TIME_OFFSETS = [timedelta(0)] * 3 + [
    sign * step
    for sign in (1, -1)
    for step in (
        timedelta(microseconds=1),
        timedelta(days=7),
        timedelta(days=30),
        timedelta(days=365),
    )
]


class DirtyDataGenerator(random.Random):
    def maybe(self, value: object, null_rate: float = 0.1) -> object:
        return None if self.random() < null_rate else value

    def code(self, *values: str) -> str | None:
        value = self.choice(values)
        variants = [value, value + "  ", " " + value, value.swapcase(), "", " ", None]
        return self.choices(variants, [12, 3, 1, 1, 1, 1, 3])[0]

    def moment(self) -> datetime:
        if self.random() < 0.03:
            return self.choice([datetime(1900, 1, 1), datetime(2041, 5, 6)])
        return self.choice(BOUNDARY_DATES) + self.choice(TIME_OFFSETS)

    def drawn(self, kind: str, reach: int = 24, srid: int | None = SRID) -> dict:
        """Generate a valid, non-empty shape centered within ``reach`` grid steps of the origin."""
        x, y = (self.randint(-reach, reach) * GRID_STEP for _ in range(2))
        size = self.choices([2, 5, 9, 30], [4, 4, 2, 1])[0]

        def random_vertex() -> tuple:
            x_jitter = self.choices([0, 1 / 16, 1, 10, 18], [16, 1, 1, 1, 1])[0]
            return (
                x + self.randint(-size, size) * GRID_STEP + x_jitter,
                y + self.randint(-size, size) * GRID_STEP,
            )

        def random_path() -> list[tuple]:
            vertex_counts = {
                "point": [1, 1, 1, 2],
                "line": [1, 2, 2, 2, 3, 5],
                "polygon": [1, 2, 3, 4, 5, 7],
            }
            return [random_vertex() for _ in range(self.choice(vertex_counts[kind]))]

        paths = [random_path() for _ in range(self.choices([1, 2, 3], [8, 2, 1])[0])]
        if kind == "polygon" and self.random() < 0.5:
            half_widths = [
                size * GRID_STEP,
                size // 2 * GRID_STEP,
                size // 4 * GRID_STEP,
            ][: self.randint(1, 3)]
            paths = [
                ring(x - w, y - w, x + w, y + w)[:: self.choice([1, -1])]
                for w in half_widths
            ]
        if self.random() < 0.1:
            paths.insert(self.randint(0, len(paths)), [])
        return shape(kind, *paths, srid=srid)

    def shapes(
        self, kind: str, count: int, srid: int = SRID, reach: int = 24
    ) -> list[dict | None]:
        """Generate shapes mostly of one kind and SRID, with duplicate, empty and invalid ones."""
        geometries: list[dict | None] = [
            None,
            shape("curve", [(0, 0)]),
            shape(None, [(0, 0)]),
        ]
        geometries += [
            {"kind": kind, "srid": srid, "paths": paths} for paths in INVALID_PATHS
        ]
        while len(geometries) < count:
            sampled_kind = self.choices(
                [kind, "point", "line", "polygon"], [15, 1, 1, 1]
            )[0]
            sampled_srid = self.choices([srid, 0, 2269, None], [20, 2, 1, 1])[0]
            geometries += [
                self.drawn(sampled_kind, reach, sampled_srid)
            ] * self.choices([1, 2, 4], [10, 2, 1])[0]
        self.shuffle(geometries)
        return geometries

    def table(
        self, key: str, shapes: list, **columns: Callable[[], object]
    ) -> list[dict]:
        ids = self.sample(range(-20, len(shapes) + 20), len(shapes))
        return [
            {
                key: row_id,
                "shape": geometry,
                **{name: factory() for name, factory in columns.items()},
            }
            for row_id, geometry in zip(ids, shapes)
        ]

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    rng = DirtyDataGenerator(seed)

    def random_timestamp() -> datetime | None:
        return rng.maybe(rng.moment())

    def make_int_factory(
        max_value: int, null_rate: float = 0.1
    ) -> Callable[[], int | None]:
        return lambda: rng.maybe(rng.randint(0, max_value), null_rate)

    def random_name() -> str | None:
        return rng.code("Oak Ave", "Ünter", "Zed", "😀", "ﬁeld")

    factories_by_type = {
        TEXT: random_name,
        LONG: make_int_factory(3),
        TIME: random_timestamp,
    }
    tables = {
        "project_buffers": rng.table(
            "buffer_id",
            rng.shapes("polygon", 70),
            project_id=lambda: rng.maybe(
                rng.choice([*range(18), 7, 7, 7, 123456789012])
            ),
            project_type=lambda: rng.code(
                "County", "County", "High Priority Storm", "Café & 100%"
            ),
            edited_at=lambda: rng.maybe(rng.moment(), 0.7),
            **{
                column: factories_by_type[data_type]
                for column, data_type in SUMMARY_COLUMNS.items()
            },
        ),
        "project_boundaries": rng.table(
            "boundary_id",
            rng.shapes("polygon", 40, srid=0),
            universal_project_id=make_int_factory(16),
        ),
        "priority_lines": rng.table(
            "conduit_id",
            rng.shapes("line", 70, srid=0, reach=60),
            priority=lambda: rng.code("HIGH", "HIGH", "MEDIUM", "LOW"),
        ),
    }
    tables_allowing_duplicates = {
        "project_lists": rng.table(
            "row",
            [None] * 50,
            project_id=make_int_factory(22),
            list_name=lambda: rng.code("county", "storm") or "other",
            project_name=random_name,
            anticipated_design_start_date=random_timestamp,
            anticipated_construction_start_date=random_timestamp,
            modified_at=lambda: rng.maybe(rng.choice(BOUNDARY_DATES[:2]), 0.3),
        ),
        "project_registry": rng.table(
            "row",
            [None] * 30,
            universal_project_id=make_int_factory(18),
            is_capital_project=lambda: rng.code("Y", "Y", "Y", "N"),
            start_date=lambda: rng.maybe(
                rng.choice(BOUNDARY_DATES[:2] + BOUNDARY_DATES[5:])
            ),
            finish_date=lambda: rng.maybe(rng.choice(BOUNDARY_DATES[3:])),
        ),
        "work_requests": rng.table(
            "request_id",
            rng.shapes("point", 300, srid=0)
            + rng.shapes("point", 250, srid=0, reach=11),
            request_date=random_timestamp,
            line_of_business=lambda: rng.code("Sanitary", "Storm", "Other"),
            address_id=make_int_factory(12),
            sani_line_id=make_int_factory(12, null_rate=0.5),
            description=lambda: rng.code(
                "sewage in the cellar", "blocked drain", "noise"
            ),
            closed_date=random_timestamp,
            loaded_at=rng.moment,
        ),
    }
    for network in ("sani", "storm"):
        tables[f"{network}_lines"] = rng.table(
            "line_id",
            rng.shapes("line", 120),
            maintenance=lambda: rng.code("District", "City", "Unknown", "Ämter"),
            material=lambda: rng.code("PVC", "CSP", "UNK"),
            line_type=lambda: rng.code("Gravity", "Gravity", "Force Main"),
            diameter_in=make_int_factory(30),
            install_year=lambda: rng.choice([None, 0, 9999, 1950, 1990, 2023]),
            upstream_structure_id=make_int_factory(90),
            downstream_structure_id=make_int_factory(90),
        )
        tables[f"{network}_structures"] = rng.table(
            "structure_id",
            rng.shapes("point", 90),
            structure_type=lambda: rng.code(
                *["Manhole"] * 3, *["Pump Station"] * 3, "Treatment Plant"
            ),
        )
        tables_allowing_duplicates[f"{network}_inspections"] = rng.table(
            "inspection_id",
            rng.shapes("line", 90, srid=0),
            line_id=make_int_factory(20),
            inspection_date=random_timestamp,
            quick_rating=lambda: rng.code("0000", "3A21", "4131", "5", "N/A", "6100"),
            ini_observation_count=lambda: rng.choice([None, -1, 0, 2, 2**31 - 1]),
            structural_observation_count=make_int_factory(4),
            loaded_at=rng.moment,
        )
    for conduit, pipe in zip(tables["priority_lines"][:25], tables["sani_lines"]):
        conduit["shape"] = _translate_and_reverse_shape(
            pipe["shape"], *rng.choice([(0, 0), (6, 8), (0, 10.0625), (-3, 1)])
        )
    return tables | {
        name: rng.with_repeats(rows)
        for name, rows in tables_allowing_duplicates.items()
    }


def _translate_and_reverse_shape(
    geometry: dict | None, dx: float, dy: float
) -> dict | None:
    """Translate and reverse a shape. Return it unchanged if it is null or has invalid paths."""
    if geometry is None or any(
        geometry["paths"] is invalid_paths for invalid_paths in INVALID_PATHS
    ):
        return geometry
    paths = [
        [(v["x"] + dx, v["y"] + dy) for v in reversed(path)]
        for path in reversed(geometry["paths"])
    ]
    return shape(geometry["kind"], *paths, srid=geometry["srid"])


def translate_and_reverse_tables(
    tables: dict[str, list[dict]], dx: float, dy: float
) -> dict[str, list[dict]]:
    """Translate all shapes by ``(dx, dy)`` and reverse the order of rows, paths and vertices."""
    return {
        name: [
            row | {"shape": _translate_and_reverse_shape(row["shape"], dx, dy)}
            for row in reversed(table)
        ]
        for name, table in tables.items()
    }
