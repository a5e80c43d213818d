"""Helpers for reading file streams and processing their micro-batches."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from veilframe.session import session_settings
from veilframe.sources import files
from veilframe.sources.tables import KeyedTable, Table

log = logging.getLogger(__name__)

# These jobs' state never expires, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LostProgressError(RuntimeError):
    """Raised when an output table contains loads that are not recorded in the checkpoint."""


@dataclass(frozen=True)
class Progress:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        path: The checkpoint directory, on a file system shared by all executors.
        every: A trigger interval such as "30 minutes", or None to process available data and stop.
        state_partitions: The number of state store partitions. It cannot change after the first
            start, so size it for the expected state growth.
    """

    path: str
    every: str | None = None
    state_partitions: int = 200


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory recursively, optionally limiting the bytes per batch."""
    # With the default maxFileAge, Spark would skip a file moved in a week after it was written.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per key, regardless of how late its duplicates arrive.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a hot key
    doesn't cause skew. ``current_timestamp`` is the batch timestamp and is stable on replay.
    """
    timestamped = stream.withColumn("_batch", current_timestamp())
    aggregated = timestamped.groupBy(key).agg(
        (F.min("_batch") == F.max("_batch")).alias("_is_new"),
        *(first(name).alias(name) for name in stream.columns if name != key),
    )
    return aggregated.filter("_is_new").select(stream.columns)


def start_foreach_batch_query(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint: Progress,
    outputs: Sequence[Table | KeyedTable],
) -> StreamingQuery:
    """Start a query that passes each batch's new or updated rows and load name to ``process_batch``.

    A batch replayed after a failure gets the same load name, which makes writes to ``outputs``
    idempotent. This relies on the checkpoint, so non-empty outputs without one are rejected.
    A handler that reads its batch more than once should cache or materialize it.
    """
    spark = stream.sparkSession
    _validate_checkpoint(spark, checkpoint, outputs)

    # Streaming disables adaptive query execution, but the handler's batch queries can still use it.
    aqe_conf = {name: spark.conf.get(name) for name in ["spark.sql.adaptive.enabled"]}

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        load = _format_load_name(batch_id)
        if all(table.has_load(load) for table in outputs):
            # The load is already committed, but the state store only advances if the batch is read.
            batch_df.write.format("noop").mode("append").save()
        with session_settings(batch_df.sparkSession, aqe_conf):
            process_batch(batch_df, load)
        log.info("Stored %s in %s", load, outputs[0].path)

    trigger = (
        {"processingTime": checkpoint.every}
        if checkpoint.every
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(run_batch)
        .outputMode("update")
        .trigger(**trigger)
    )
    default_conf = {
        key: value
        for key, value in _STATE_STORE_CONFIG.items()
        if not spark.conf.get(key, None)
    }
    partition_conf = {"spark.sql.shuffle.partitions": str(checkpoint.state_partitions)}
    with session_settings(spark, default_conf | partition_conf):
        return writer.start(checkpointLocation=checkpoint.path)


def _format_load_name(batch_id: int) -> str:
    return f"batch-{batch_id:010d}"


def _validate_checkpoint(
    spark: SparkSession, checkpoint: Progress, outputs: Sequence[Table | KeyedTable]
) -> None:
    started_ids = [
        int(name) for name in files.list_names(spark, f"{checkpoint.path}/offsets")
    ]
    for table in outputs:
        loads = table.loads()
        batch_loads = [load for load in loads if load.startswith("batch-")]
        if loads and (
            not started_ids
            or max(batch_loads, default="") > _format_load_name(max(started_ids))
        ):
            raise LostProgressError(
                f"{table.path} holds loads that {checkpoint.path} has no record of. "
                "Restore the checkpoint or start with an empty table."
            )
