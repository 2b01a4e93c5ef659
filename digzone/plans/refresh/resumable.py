"""Full refresh that checkpoints each section so it can resume after an interruption."""

from __future__ import annotations

import logging
import uuid
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from digzone.operators.keyed import union_all
from digzone.operators.lineage import new_staging_path, scoped
from digzone.plans.refresh.columns import refreshed
from digzone.plans.refresh.full import select_summary_columns
from digzone.plans.refresh.tallies import tally
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources.catalog import Catalog, Source
from digzone.sources.files import Journal
from digzone.sources.schemas import BUFFERS
from digzone.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)

# Each section runs one spatial join and is checkpointed on completion.
SECTIONS = {
    "assets": ("sani_lines", "storm_lines", "sani_structures", "storm_structures"),
    "condition": ("sani_inspections", "storm_inspections", "priority_lines"),
    "activity": ("work_requests", "project_boundaries"),
}


class ResumableRefresh:
    """Resume the last run at ``output``, or start a new one if its settings or inputs changed.

    If no as-of time is given, an interrupted run keeps its original one, even if it must start
    over. Restarting is therefore always safe: it completes an interrupted run, is a no-op for a
    finished one, and starts the next run as of now once the input tables have changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        settings: Settings = Settings(),
    ) -> None:
        self._target = SnapshotTable(spark, output)
        self._catalog = Catalog(spark, source, settings, self._target.root)
        self._catalog.check()
        journal = Journal(spark, f"{self._target.root}/_runs")
        fingerprints = self._catalog.fingerprints()

        if last_run := journal.latest():
            self.run_id = last_run["run_id"]
            as_of = settings.as_of or datetime.fromisoformat(
                last_run["settings"]["as_of"]
            )
            resume_settings = replace(settings, as_of=as_of)
            if self.is_finished and self._catalog.is_stored_at(
                BUFFERS, self._target.root
            ):
                fingerprints[BUFFERS] = last_run["inputs"].get(BUFFERS)
            can_resume = (
                last_run["settings"] == resume_settings.as_record()
                and last_run["inputs"] == fingerprints
            )
            if can_resume or not self.is_finished:
                self._catalog.settings = resume_settings
            if can_resume:
                return
        self.run_id = uuid.uuid4().hex
        journal.append(
            {
                "run_id": self.run_id,
                "settings": self.settings.as_record(),
                "inputs": fingerprints,
            }
        )

    @property
    def settings(self) -> Settings:
        return self._catalog.settings

    @property
    def pending(self) -> list[str]:
        """Names of the incomplete sections, including any that were partially written."""
        return [name for name in SECTIONS if not self._section(name).version]

    @property
    def is_finished(self) -> bool:
        """Whether this run's ID was committed with the table; the ID survives other jobs' writes."""
        return self._target.properties.get("run_id") == self.run_id

    def advance(self, max_sections: int | None = None) -> None:
        """Run pending sections sequentially, up to ``max_sections`` if set, without publishing."""
        for name in self.pending[:max_sections]:
            self._section(name).replace(tally(self._catalog, SECTIONS[name]))
            log.info("Run %s finished the section %s", self.run_id, name)

    def finish(self) -> DataFrame:
        """Run the remaining sections, then atomically publish and return the refreshed table."""
        if not self.is_finished:
            self.advance()
            tallies = union_all(self._section(name).read() for name in SECTIONS)
            table = refreshed(
                self._catalog, self._catalog.table_to_update(BUFFERS), tallies
            )
            self._catalog.publish(BUFFERS, table, self._target.root, run_id=self.run_id)
        return self.current()

    def current(self) -> DataFrame:
        """Return the latest published table, or the source buffers if none has been published."""
        return (
            self._target.read()
            if self._target.version
            else self._catalog.whole_table(BUFFERS)
        )

    def _section(self, name: str) -> SnapshotTable:
        return SnapshotTable(
            self._catalog.spark, f"{self._target.root}/_runs/{self.run_id}/{name}"
        )


@scoped
def resumable_refresh(
    spark: SparkSession, source: Source, output: str, settings: Settings = Settings()
) -> DataFrame:
    """Run a checkpointed full refresh, or resume the interrupted run at ``output``."""
    return select_summary_columns(
        ResumableRefresh(spark, source, output, settings).finish()
    )


@scoped
def refresh_resume_after_stop(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
    stop_after: int = 1,
) -> DataFrame:
    """Simulate failure recovery by stopping a refresh midway and resuming from its checkpoints."""
    output = output or new_staging_path(spark, "output")
    ResumableRefresh(spark, source, output, settings).advance(stop_after)
    return resumable_refresh(spark, source, output, replace(settings, as_of=None))
