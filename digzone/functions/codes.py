"""Manually entered codes. Trailing spaces are ignored; all other differences are significant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, rtrim, substring, when

# Default values for a missing maintainer, material or inspection rating.
UNKNOWN_MAINTAINER = "Unknown"
UNKNOWN_MATERIAL = "UNK"
NO_DEFECT_RATING = "0000"

LEAST_SEVERE_GRADE = 4


def code(column: str) -> Column:
    """Normalize a code for comparison and grouping by trimming trailing spaces."""
    return rtrim(column)


def label(column: str, default: str) -> Column:
    """Return the normalized code for display, or ``default`` if it is null or empty."""
    return coalesce(nullif(code(column), lit("")), lit(default))


def maintainer_label() -> Column:
    return label("maintenance", UNKNOWN_MAINTAINER)


def material_label() -> Column:
    return label("material", UNKNOWN_MATERIAL)


def worst_defect_grade() -> Column:
    """Parse the worst defect grade from the rating's first character; null unless it is 0 to 5."""
    first_char = substring("quick_rating", 1, 1)
    return when(first_char.between("0", "5"), first_char.try_cast("int"))
