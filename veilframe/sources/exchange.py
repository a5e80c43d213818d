"""Export and import tables as plain Parquet to exchange data with other sites."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from veilframe.sources import files
from veilframe.sources.tables import Table
from veilframe.workspace import write_and_count

log = logging.getLogger(__name__)

# Lists the files in an export. Parquet readers skip names that start with an underscore.
_MANIFEST = "_exported_files"


@dataclass(frozen=True)
class SchemaDifferences:
    """Differences between a file's schema and the expected schema. Falsy if there are none."""

    missing: tuple[str, ...]
    extra: tuple[str, ...]
    retyped: tuple[str, ...]

    def __bool__(self) -> bool:
        return bool(self.missing or self.extra or self.retyped)


@dataclass(frozen=True)
class ImportCounts:
    imported_rows: int
    table_rows: int


def compare_schemas(actual: StructType, expected: StructType) -> SchemaDifferences:
    """Compare two schemas, matching columns by name and ignoring order and case."""
    actual_types = {column.name.lower(): column.dataType for column in actual}
    expected_names = {name.lower() for name in expected.names}
    return SchemaDifferences(
        missing=tuple(
            name for name in expected.names if name.lower() not in actual_types
        ),
        extra=tuple(
            name for name in actual.names if name.lower() not in expected_names
        ),
        retyped=tuple(
            column.name
            for column in expected
            if actual_types.get(column.name.lower(), column.dataType) != column.dataType
        ),
    )


def export_parquet(df: DataFrame, folder: str, replace: bool = False) -> int:
    """Write a Parquet folder, publishing it only once complete, and return the row count.

    With ``replace``, an existing export is archived in ``files.archive_folder`` and replaced.
    Without it, the call is a no-op if the folder already contains exactly these rows. Any other
    existing folder raises ``FileExistsError``, as does replacing one with non-export files.
    """
    spark = df.sparkSession
    folder_exists = files.exists(spark, folder)
    if not folder_exists or replace and _is_export(spark, folder):
        with files.staged_folder(spark, folder) as staging_path:
            row_count = write_and_count(df, staging_path)
            file_names = files.list_names(spark, staging_path)
            files.write_text(
                spark, f"{staging_path}/{_MANIFEST}", "\n".join(file_names)
            )
            if folder_exists:
                log.info(
                    "The earlier export is kept in %s",
                    files.move_to_archive(spark, folder, folder),
                )
        return row_count
    if not replace and files.glob_exists(spark, f"{folder}/*.parquet"):
        existing = spark.read.parquet(folder)
        if existing.dtypes == df.dtypes and (
            fingerprint := _compute_fingerprint(existing)
        ) == _compute_fingerprint(df):
            return fingerprint.row_count
    reason = (
        "holds files that no export wrote"
        if replace
        else "isn't an export of these rows"
    )
    raise FileExistsError(f"{folder} exists and {reason}")


def read_export(table: Table, path: str) -> tuple[DataFrame, SchemaDifferences]:
    """Read a Parquet file or folder and compare its schema with the target table's."""
    df = table.spark.read.parquet(path)
    differences = compare_schemas(df.schema, table.schema)
    if len(differences.missing) == len(table.schema):
        raise ValueError(f"{path} has none of the table's columns")
    if differences:
        log.info("%s differs from the declared schema: %s", path, differences)
    return df, differences


def import_parquet(table: Table, path: str) -> ImportCounts:
    """Append an export, matching columns by name. A failed read leaves the table unchanged."""
    df, _ = read_export(table, path)
    counts = ImportCounts(table.append(df), table.read().count())
    log.info("Imported %s: %s", path, counts)
    return counts


def _is_export(spark: SparkSession, folder: str) -> bool:
    manifest = f"{folder}/{_MANIFEST}"
    if not files.exists(spark, manifest):
        return False
    return set(files.list_names(spark, folder)) <= set(
        files.read_text(spark, manifest).split("\n")
    )


def _compute_fingerprint(df: DataFrame) -> Row:
    """Return the row count and an order-independent checksum of the rows."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(20,0)")
    return df.agg(
        count("*").alias("row_count"), F.sum(row_hash).alias("checksum")
    ).first()
