"""The parameters of a run."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import datetime

from digzone.functions.times import years_before
from digzone.operators.grid import Grid


@dataclass(frozen=True)
class Settings:
    """All job inputs other than the tables.

    Attributes:
        as_of: The reference timestamp for the run. None uses the current time when the run starts.
        call_years: The look-back window for recent service calls, in calendar years.
        inspection_years: Inspections go stale after this many calendar years.
        srid: The district's coordinate system.
        county_type: The project type of buffers that are updated from the county list.
        storm_type: The project type of buffers that are updated from the storm list.
        report_root: The base URL of the detail report links.
        cell_size: The cell width of the join grid, in feet. Affects performance only.
    """

    as_of: datetime | None = None
    call_years: int = 5
    inspection_years: int = 5
    srid: int = 2913
    county_type: str = "County"
    storm_type: str = "High Priority Storm"
    report_root: str = "https://reports.example/?/"
    cell_size: float = Grid.size

    def __post_init__(self) -> None:
        if self.as_of and self.as_of.tzinfo:
            raise ValueError(
                "The as-of time is on the tables' local clock and takes no time zone"
            )
        if min(self.call_years, self.inspection_years) < 0:
            raise ValueError(
                "Look-backs count years into the past and cannot be negative"
            )

    def pinned(self) -> Settings:
        """Return these settings with ``as_of`` set to the current time if it was not given."""
        return self if self.as_of else replace(self, as_of=datetime.now())

    @property
    def call_cutoff(self) -> datetime:
        return years_before(self.as_of, self.call_years)

    @property
    def inspection_cutoff(self) -> datetime:
        return years_before(self.as_of, self.inspection_years)

    def as_record(self) -> dict:
        """Return a JSON-serializable dict to store with a result. ``as_of`` must be set."""
        return asdict(self) | {"as_of": self.as_of.isoformat()}


# The district's current extract ends at this timestamp. Jobs called from Python without settings
# use it for reproducible results; the command line defaults to the current time.
EXTRACT_SETTINGS = Settings(as_of=datetime(2024, 1, 15))

# When the buffer table in that extract was last refreshed.
EXTRACT_LAST_RUN = datetime(2023, 12, 15)
