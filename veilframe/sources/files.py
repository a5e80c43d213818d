"""File operations for any Hadoop-compatible file system available to Spark."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    return _resolve_path(spark, path)[1].toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, except those Spark hides. Empty if it doesn't exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents. No-op if the folder already exists."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"Can't create the folder {folder}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Fails if the target exists."""
    _rename(spark, source, target, "NONE")


def archive_folder(dataset_path: str) -> str:
    """Return the hidden sibling folder that archives old versions of a table, export or report."""
    return posixpath.join(
        _parent_path(dataset_path),
        f"_superseded-{posixpath.basename(dataset_path.rstrip('/'))}",
    )


def move_to_archive(spark: SparkSession, path: str, dataset_path: str) -> str:
    """Move all or part of a dataset to its hidden archive folder and return the new path."""
    folder = archive_folder(qualify_path(spark, dataset_path))
    make_folder(spark, folder)
    archived_path = unique_path(folder, posixpath.basename(path.rstrip("/")))
    move(spark, path, archived_path)
    return archived_path


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or overwrite a small text file, so readers never see a partial write."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if file_system.isDirectory(hadoop_path):
        raise IsADirectoryError(f"{path} is a folder")
    with temporary_path(spark, _parent_path(path)) as staging_path:
        stream = file_system.create(_resolve_path(spark, staging_path)[1])
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        _rename(spark, staging_path, path, "OVERWRITE")


@contextmanager
def staged_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``folder`` if the block succeeds."""
    with temporary_path(spark, _parent_path(folder)) as staging_path:
        yield staging_path
        move(spark, staging_path, folder)


@contextmanager
def temporary_path(
    spark: SparkSession, parent: str, prefix: str = "_draft"
) -> Iterator[str]:
    """Yield a unique path under ``parent`` and delete anything at that path on exit."""
    path = unique_path(parent, prefix)
    try:
        yield path
    finally:
        remove_owned_folder(spark, path)


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders the caller created in the current run."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.delete(hadoop_path, True)


def remove_owned_folder_at_exit(spark: SparkSession, path: str) -> None:
    """Like ``remove_owned_folder``, but deferred until the application exits."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.deleteOnExit(hadoop_path)


def create_session_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary folder under ``parent`` that is deleted when the application exits."""
    folder = unique_path(parent, prefix)
    make_folder(spark, folder)
    remove_owned_folder_at_exit(spark, folder)
    return folder


def unique_path(parent: str, prefix: str) -> str:
    return posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")


def _parent_path(path: str) -> str:
    return posixpath.dirname(path.rstrip("/"))


def _hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_class(spark, "Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def _rename(spark: SparkSession, source: str, target: str, rename_option: str) -> None:
    # FileSystem.rename would move the source into an existing folder; FileContext raises instead.
    source_path = _resolve_path(spark, source)[1]
    target_path = _resolve_path(spark, target)[1]
    option_type = _hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(option_type, 1)
    options[0] = option_type.valueOf(rename_option)
    context = _hadoop_class(spark, "FileContext").getFileContext(
        target_path.toUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(source_path, target_path, options)
