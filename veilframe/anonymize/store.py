"""Store validated records and collect write metrics."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from veilframe.anonymize.screening import accepted
from veilframe.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WriteMetrics:
    read_records: int
    anonymized_records: int
    stored_records: int


def append_accepted_records(validated_df: DataFrame, table: Table) -> WriteMetrics:
    """Append the accepted rows to a table, collecting all three counts during the write."""
    observation = Observation()
    observed_df = validated_df.observe(
        observation, count("*").alias("read"), count("reason").alias("bad")
    )
    stored_count = table.create().append(accepted(observed_df))
    metrics = WriteMetrics(
        observation.get["read"],
        observation.get["read"] - observation.get["bad"],
        stored_count,
    )
    log.info("Appended to %s: %s", table.path, metrics)
    return metrics
