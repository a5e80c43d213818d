"""Remove identifiers from stored rows that were not properly de-identified."""

import logging

from pyspark.sql.functions import col, count_if, greatest

from veilframe.anonymize.policy import build_repair_policy
from veilframe.plans.runs import JobSettings
from veilframe.reporting.cumulative import COUNTS_FOLDER, refresh_report
from veilframe.reporting.views import define_views
from veilframe.sources import files
from veilframe.sources.tables import Table

log = logging.getLogger(__name__)


def repair_table(persons: Table, job: JobSettings) -> dict[str, int]:
    """Repair a persons table in place, then refresh its views and report. Idempotent.

    Returns the number of repaired values per column. Only affected loads are rewritten. Their
    old files are moved to the table's ``files.archive_folder`` and still contain the
    identifiers, so delete that folder once the repair is accepted.
    """
    persons.finish_rewrites()
    repairs = {
        name: rule(col(name)) for name, rule in build_repair_policy(job.privacy).items()
    }
    count_exprs = [
        count_if(expr != col(name)).alias(name) for name, expr in repairs.items()
    ]
    counts_by_load = persons.read().groupBy(persons.load_of_row()).agg(*count_exprs)
    # Safe to collect: at most one row per load, and the driver already lists the loads.
    affected_loads = counts_by_load.filter(greatest(*repairs) > 0).collect()

    counts_path = f"{persons.path}/{COUNTS_FOLDER}"
    if affected_loads and files.exists(persons.spark, counts_path):
        files.move_to_archive(persons.spark, counts_path, persons.path)
    for load, *_ in affected_loads:
        persons.rewrite(load, lambda df: df.withColumns(repairs))
    repair_counts = {name: sum(row[name] for row in affected_loads) for name in repairs}
    log.info("Repaired values in %s: %s", persons.path, repair_counts)
    define_views(persons, job.database)
    refresh_report(persons, job.report_path, job.report)
    return repair_counts
