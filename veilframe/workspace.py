"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from veilframe.sources import files

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Only local mode falls back to a temporary one."""
    configured_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
    shared_dir = configured_dir or spark.sparkContext.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(
        shared_dir := tempfile.mkdtemp(prefix="veilframe-")
    )
    files.remove_owned_folder_at_exit(spark, shared_dir)
    return spark.sparkContext.getCheckpointDir()


def make_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory for a job's output tables and files."""
    return files.unique_path(get_shared_dir(spark), purpose)


def write_and_count(df: DataFrame, path: str) -> int:
    """Write ``df`` to a new Parquet directory and return the row count without a second pass."""
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.parquet(path)
    return observation.get["rows"]


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing a table to the shared directory.

    Downstream reads benefit from column pruning, and Spark plans joins from the table's real size.
    The table is deleted when the application exits.
    """
    return IterationState().advance(df)


class IterationState:
    """State of an iterative job. Materializes each iteration, then deletes the previous one."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        previous_path = self._folder
        self._folder = files.create_session_folder(
            spark, get_shared_dir(spark), "intermediate"
        )
        df.write.mode("append").parquet(self._folder)
        if previous_path:
            files.remove_owned_folder(spark, previous_path)
        return spark.read.schema(df.schema).parquet(self._folder)


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the data when the ``with`` block exits."""
    spark = df.sparkSession
    with files.temporary_path(
        spark, get_shared_dir(spark), "intermediate"
    ) as temp_path:
        df.write.parquet(temp_path)
        yield spark.read.schema(df.schema).parquet(temp_path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist ``df`` until the ``with`` block exits. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
