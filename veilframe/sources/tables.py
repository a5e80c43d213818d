"""Parquet tables that are updated through atomic, named loads.

Each load is written to a hidden staging directory and then renamed into the table directory. Loads
are therefore atomic and idempotent, and files from earlier runs are never deleted. Like Structured
Streaming, this requires a single writer and a file system with atomic renames.
"""

import re
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, split, url_decode
from pyspark.sql.types import StructType

from veilframe.operators.joins import null_safe_join
from veilframe.schemas import INT, struct_of
from veilframe.sources import files
from veilframe.workspace import materialized, write_and_count


def generate_load_name() -> str:
    """Generate a unique name for a one-off load. Names sort chronologically."""
    return f"load-{time.time_ns()}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Table:
    """An append-only table that any process can reopen from its path."""

    spark: SparkSession
    path: str
    schema: StructType
    _catalog_names: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def create(self) -> "Table":
        """Create the table if it does not exist, preserving any existing rows."""
        if not files.exists(self.spark, self.path):
            files.make_folder(self.spark, self.path)
        return self

    def loads(self) -> list[str]:
        return files.list_names(self.spark, self.path)

    def has_load(self, load: str) -> bool:
        return files.exists(self.spark, self._folder(load))

    def append(
        self,
        df: DataFrame,
        load: str | None = None,
        attachments: Mapping[str, DataFrame] | None = None,
    ) -> int:
        """Append rows and return the number written, or 0 if the named load already exists.

        Columns are matched by name: missing ones become null and extra ones are dropped.
        ``attachments`` are sidecar tables, committed with the rows and hidden from table readers.
        """
        load = load or generate_load_name()
        if self.has_load(load):
            return 0
        with files.staged_folder(self.spark, self._folder(load)) as staging_dir:
            row_count = write_and_count(df.to(self.schema), staging_dir)
            for name, attachment in (attachments or {}).items():
                attachment.write.parquet(f"{staging_dir}/_attached/{name}")
        for name in self._catalog_names:
            self.spark.catalog.refreshTable(name)
        return row_count

    def rewrite(self, load: str, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Replace a load with its transformed rows, archiving the old files outside the table.

        The new files are fully written before the old ones are moved. If the swap is interrupted
        after that, ``finish_rewrites`` completes it.
        """
        existing_df = self.spark.read.parquet(self._folder(load))
        with files.staged_folder(
            self.spark, f"{self.path}/_rewritten/{load}"
        ) as staging_dir:
            transform(existing_df).to(existing_df.schema).write.parquet(staging_dir)
        self.finish_rewrites()

    def finish_rewrites(self) -> None:
        for load in files.list_names(self.spark, f"{self.path}/_rewritten"):
            load_dir = self._folder(load)
            rewritten_dir = f"{self.path}/_rewritten/{load}"
            if files.exists(self.spark, f"{load_dir}/_attached"):
                files.move(
                    self.spark, f"{load_dir}/_attached", f"{rewritten_dir}/_attached"
                )
            if self.has_load(load):
                files.move_to_archive(self.spark, load_dir, self.path)
            files.move(self.spark, rewritten_dir, load_dir)

    def load_of_row(self) -> Column:
        """Return a column with the load name of each row returned by ``read``."""
        depth = files.qualify_path(self.spark, self.path).count("/") + 1
        return url_decode(split("_metadata.file_path", "/")[depth]).alias("load")

    def read(self) -> DataFrame:
        """Read all committed loads, or return an empty DataFrame if the table does not exist."""
        paths = [self.path] if files.exists(self.spark, self.path) else []
        return _read_parquet(self.spark, paths, self.schema)

    def read_loads(self, loads: Sequence[str]) -> DataFrame:
        return _read_parquet(
            self.spark, [f"{self.path}/{load}" for load in loads], self.schema
        )

    def read_attachments(
        self, name: str, schema: StructType, load: str = "*"
    ) -> DataFrame:
        """Read the named attachment from one load, or from all loads that have it."""
        pattern = f"{self.path}/{load}/_attached/{name}"
        paths = [pattern] if files.glob_exists(self.spark, pattern) else []
        return _read_parquet(self.spark, paths, schema)

    def register(self, name: str) -> None:
        """Register the table in the catalog so that it can be queried with SQL.

        Appends through this instance are visible immediately. Register again to see other appends.
        """
        catalog = self.spark.catalog
        self.create()
        if not catalog.tableExists(name):
            catalog.createTable(
                name,
                path=files.qualify_path(self.spark, self.path),
                source="parquet",
                schema=self.schema,
                description=self._description(),
                recursiveFileLookup="true",
            )
        elif catalog.getTable(name).description == self._description():
            catalog.refreshTable(name)
        else:
            raise ValueError(f"The name {name} belongs to another table")
        self._catalog_names.add(name)

    def _description(self) -> str:
        return f"Loads in {files.qualify_path(self.spark, self.path)}"

    def _folder(self, load: str) -> str:
        return f"{self.path}/{_validate_load_name(load)}"


class _TableVersion(NamedTuple):
    """A keyed table's version directory: a delta ("changes"), snapshot ("all") or "compaction"."""

    number: str
    kind: str
    load: str


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, using null-safe key comparison.

    A load writes only changed rows, and reads select the latest row per key. Once a read spans
    ``max_versions`` directories, they are compacted into a new one, which bounds the read cost.
    Compaction drops rows that match the SQL predicate ``expired``.

    Without ``keep_history``, this instance deletes the versions it wrote once they are two
    compactions old. Those loads are then no longer tracked, which suits streaming state.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    max_versions: int = 16
    expired: str = "false"
    keep_history: bool = True
    _written: set[_TableVersion] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def loads(self) -> list[str]:
        """Return the names of the applied loads, in commit order."""
        return [
            version.load for version in self._versions() if version.kind != "compaction"
        ]

    def has_load(self, load: str) -> bool:
        return load in self.loads()

    def read(self, of: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key, optionally restricted to the keys in ``of``."""
        return self._current_rows(self._live_versions(), of)

    def replace(self, df: DataFrame, load: str) -> None:
        """Overwrite the table's contents with ``df``."""
        if not self.has_load(load):
            self._write(df, "all", load)

    def upsert(self, df: DataFrame, load: str) -> None:
        """Insert rows with new keys and replace rows with existing keys."""
        if not self.has_load(load):
            self._write(df, "changes", load)
        if len(self._live_versions()) >= self.max_versions:
            self._write(
                self.read().filter(f"({self.expired}) IS NOT TRUE"), "compaction", load
            )

    def merge(self, df: DataFrame, load: str, combine: Sequence[Column]) -> None:
        """Aggregate each incoming row with the current row for its key, and upsert the result.

        ``df`` must have unique keys, and ``combine`` must have one aggregate per non-key column.
        """
        live_versions = self._live_versions()
        if not live_versions or self.has_load(load):
            self.upsert(df, load)
            return
        # Materializing gives Spark the load's size, so a small load is joined without a shuffle.
        with materialized(df.to(self.schema)) as changes:
            combined = changes.unionByName(
                self._current_rows(live_versions, of=changes)
            )
            self.upsert(combined.groupBy(*self.keys).agg(*combine), load)

    def _write(self, df: DataFrame, kind: str, load: str) -> None:
        version_no = (
            max((int(version.number) for version in self._versions()), default=0) + 1
        )
        version = _TableVersion(f"{version_no:010d}", kind, _validate_load_name(load))
        with files.staged_folder(self.spark, self._folder(version)) as staging_dir:
            df.to(self.schema).withColumn("_version", lit(version_no)).write.parquet(
                staging_dir
            )
        if not self.keep_history:
            self._written.add(version)
            self._remove_outdated()

    def _remove_outdated(self) -> None:
        """Delete this instance's old versions, keeping the previous generation for active readers."""
        snapshots = [
            version for version in self._versions() if version.kind != "changes"
        ]
        for version in sorted(self._written):
            if len(snapshots) > 1 and version < snapshots[-2]:
                files.remove_owned_folder(self.spark, self._folder(version))
                self._written.remove(version)

    def _folder(self, version: _TableVersion) -> str:
        return f"{self.path}/{'-'.join(version)}"

    def _versions(self) -> list[_TableVersion]:
        return [
            _TableVersion(*name.split("-", 2))
            for name in files.list_names(self.spark, self.path)
        ]

    def _live_versions(self) -> list[_TableVersion]:
        versions = self._versions()
        snapshot_indices = [
            i for i, version in enumerate(versions) if version.kind != "changes"
        ]
        return versions[max(snapshot_indices, default=0) :]

    def _current_rows(
        self, versions: Sequence[_TableVersion], of: DataFrame | None = None
    ) -> DataFrame:
        schema = StructType([*self.schema, *struct_of(_version=INT)])
        df = _read_parquet(
            self.spark, [self._folder(version) for version in versions], schema
        )
        if of is not None:
            df = null_safe_join(df, of, self.keys, "left_semi")
        if len(versions) > 1:
            # A key has at most one row per version, so the window partitions are small.
            latest_version = F.max("_version").over(Window.partitionBy(*self.keys))
            df = df.withColumn("_newest", latest_version).filter(
                col("_version") == col("_newest")
            )
        return df.select(self.schema.names)


def _read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    if not paths:
        return spark.range(1).filter(lit(False)).select().to(schema)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def _validate_load_name(load: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", load):
        raise ValueError(f"A load's name must be usable as a folder name: {load!r}")
    return load
