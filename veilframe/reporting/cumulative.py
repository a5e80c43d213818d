"""Incremental reporting over a growing table, scanning only its new loads.

Aggregated counts are stored in a hidden folder of the table, and a refresh rewrites only those
that change. They are only a cache: if they don't match the table's loads, they are recomputed
from the full table.
"""

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from veilframe.reporting import report
from veilframe.reporting.questions import ReportSettings
from veilframe.sources.tables import KeyedTable, Table

COUNTS_FOLDER = "_tallies"


class CumulativeReport:
    """Incremental report. Reuse one instance for frequent refreshes so it removes stale counts."""

    def __init__(self, persons: Table, settings: ReportSettings) -> None:
        self._persons, self._settings = persons, settings
        settings_digest = _digest(
            [settings.provider, settings.senior_age, settings.senior_bands]
        )
        counts_path = f"{persons.path}/{COUNTS_FOLDER}/{settings_digest}"
        self._saved = KeyedTable(
            persons.spark,
            counts_path,
            report.COUNTS_SCHEMA,
            report.COUNTS_KEY,
            keep_history=False,
        )

    def write(self, path: str) -> None:
        """Write the report over all of the table's loads."""
        report.save_report(
            report.build_report_from_counts(self.tally(), self._settings), path
        )

    def tally(self) -> DataFrame:
        """Update the cached counts with any new loads and return the counts for all loads."""
        loads = self._persons.loads()
        num_cached = self._counted(loads)
        if not num_cached or num_cached < len(loads):
            counts = report.tally(
                self._persons.read_loads(loads[num_cached:]), self._settings
            )
            version = f"{len(loads)}-{_digest(loads)}-{uuid.uuid4().hex[:8]}"
            if num_cached:
                self._saved.merge(counts, version, report.count_merge_aggregates())
            else:
                self._saved.replace(counts, version)
        return self._saved.read()

    def _counted(self, loads: Sequence[str]) -> int:
        """Return the length of the cached prefix of ``loads``, or 0 if the cache doesn't match."""
        if not (versions := self._saved.loads()):
            return 0
        count, digest, _ = versions[-1].split("-")
        return int(count) if digest == _digest(loads[: int(count)]) else 0


def refresh_report(persons: Table, path: str, settings: ReportSettings) -> None:
    """Write the report over all of a table's loads."""
    CumulativeReport(persons, settings).write(path)


def _digest(values: Sequence[object]) -> str:
    return hashlib.sha256(repr(list(values)).encode()).hexdigest()[:16]
