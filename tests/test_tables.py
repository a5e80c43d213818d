from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from tests.samples import make_dataframe, make_stored_person
from tests.support import collect_sorted_rows
from veilframe import workspace
from veilframe.schemas import BIGINT, PERSONS_SCHEMA, STRING, struct_of
from veilframe.sources import files
from veilframe.sources.exchange import (
    ImportCounts,
    SchemaDifferences,
    compare_schemas,
    export_parquet,
    import_parquet,
)
from veilframe.sources.tables import KeyedTable, Table

COUNTS_SCHEMA = struct_of(key=STRING, n=BIGINT)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "new" / "table"), COUNTS_SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "keyed"), COUNTS_SCHEMA, ["key"], max_versions=3
    )


def make_failing_df(spark):
    """Return a DataFrame whose last partition fails after the others have been written."""
    failing_col = when(col("id") == 99, raise_error("lost")).otherwise(col("id"))
    return spark.range(0, 100, numPartitions=20).select(failing_col.alias("n"))


def test_append_matches_columns_by_name_and_keeps_duplicates(spark, table):
    assert (
        table.append(
            make_dataframe(
                spark, [(1, "x", "a")] * 2, "N int, extra string, key string"
            )
        )
        == 2
    )
    assert table.append(make_dataframe(spark, [(5,)], "n bigint")) == 1
    assert table.append(make_dataframe(spark, [], COUNTS_SCHEMA)) == 0
    assert collect_sorted_rows(table.read()) == [(None, 5), ("a", 1), ("a", 1)]


def test_repeated_create_and_register_preserve_rows(spark, table):
    assert collect_sorted_rows(table.read()) == []
    table.create().append(make_dataframe(spark, [("a", 1)], COUNTS_SCHEMA))
    table.register("reopened")
    spark.sql("DROP TABLE reopened")
    other_session = spark.newSession()
    Table(other_session, table.path, COUNTS_SCHEMA).create().register("reopened")
    assert collect_sorted_rows(other_session.table("reopened")) == [("a", 1)]
    with pytest.raises(ValueError, match="another table"):
        Table(spark, table.path + "-other", COUNTS_SCHEMA).register("reopened")


def test_named_load_is_idempotent(spark, table):
    df = make_dataframe(spark, [("a", 1)], COUNTS_SCHEMA)
    assert [table.append(df, "monday"), table.append(df, "monday")] == [1, 0]
    assert table.loads() == ["monday"]
    with pytest.raises(ValueError, match="folder name"):
        table.append(df, "../outside")


def test_failed_load_leaves_no_partial_output(spark, table):
    with pytest.raises(Exception, match="lost"):
        table.append(make_failing_df(spark))
    with pytest.raises(Exception, match="lost"):
        table.append(
            make_dataframe(spark, [("a", 1)], COUNTS_SCHEMA),
            attachments={"notes": make_failing_df(spark)},
        )
    assert list(Path(table.path).iterdir()) == []


def test_task_retry_does_not_duplicate_or_miscount_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = (
        spark.range(0, 50, numPartitions=2)
        .toDF("n")
        .mapInArrow(fail_first_attempt, "n long")
    )
    assert table.append(df) == 50
    assert collect_sorted_rows(table.read()) == [(None, n) for n in range(50)]


def test_table_read_excludes_attachments(spark, table):
    assert collect_sorted_rows(table.read_attachments("notes", COUNTS_SCHEMA)) == []
    for load_name in ("one", "two"):
        notes_df = make_dataframe(spark, [(load_name, 1)], COUNTS_SCHEMA)
        table.append(
            make_dataframe(spark, [("row", 0)], COUNTS_SCHEMA),
            load_name,
            {"notes": notes_df},
        )
    assert collect_sorted_rows(table.read()) == [("row", 0)] * 2
    assert collect_sorted_rows(table.read_attachments("notes", COUNTS_SCHEMA)) == [
        ("one", 1),
        ("two", 1),
    ]
    assert collect_sorted_rows(
        table.read_attachments("notes", COUNTS_SCHEMA, "two")
    ) == [("two", 1)]


def test_keyed_table_merges_each_load_once_across_compactions(spark, keyed):
    for load_no in (1, 2, 2, 3, 4, 1):
        df = make_dataframe(
            spark, [(None, 1), (f"only {load_no}", load_no)], COUNTS_SCHEMA
        )
        keyed.merge(df, f"load-{load_no}", [F.sum("n").alias("n")])
    assert keyed.loads() == ["load-1", "load-2", "load-3", "load-4"]
    assert collect_sorted_rows(keyed.read()) == [
        (None, 4),
        *((f"only {n}", n) for n in (1, 2, 3, 4)),
    ]
    assert len({Path(name).parent for name in keyed.read().inputFiles()}) == 2


def test_keyed_table_upserts_and_replaces(spark, keyed):
    keyed.upsert(make_dataframe(spark, [("a", 1), ("b", 1)], COUNTS_SCHEMA), "first")
    keyed.upsert(make_dataframe(spark, [("b", None)], COUNTS_SCHEMA), "second")
    assert collect_sorted_rows(keyed.read()) == [("a", 1), ("b", None)]
    keyed.replace(make_dataframe(spark, [("c", 3)], COUNTS_SCHEMA), "third")
    assert collect_sorted_rows(keyed.read()) == [("c", 3)]


def test_keyed_table_without_history_deletes_only_its_own_old_versions(spark, keyed):
    keyed.upsert(
        make_dataframe(spark, [("old", 1), ("done", 0)], COUNTS_SCHEMA), "earlier-run"
    )
    no_history_table = replace(keyed, keep_history=False, expired="n = 0")
    for batch_no in range(1, 11):
        no_history_table.upsert(
            make_dataframe(spark, [("new", batch_no)], COUNTS_SCHEMA),
            f"batch-{batch_no}",
        )
        version_dirs = files.list_names(spark, keyed.path)
        assert (
            version_dirs[0].endswith("earlier-run")
            and len(version_dirs) <= 2 * keyed.max_versions
        )
    assert collect_sorted_rows(no_history_table.read()) == [("new", 10), ("old", 1)]


def test_export_with_replace_overwrites_unless_directory_has_unrelated_files(
    spark, tmp_path
):
    export_dir = tmp_path / "export"
    export_parquet(spark.range(0, 50, 1, 5).toDF("n"), str(export_dir))
    assert export_parquet(spark.range(2).toDF("n"), str(export_dir), replace=True) == 2
    with pytest.raises(Exception, match="lost"):
        export_parquet(make_failing_df(spark), str(export_dir), replace=True)
    assert collect_sorted_rows(
        spark.read.parquet(*map(str, export_dir.rglob("*.parquet")))
    ) == [(0,), (1,)]
    (archived_export,) = Path(files.archive_folder(str(export_dir))).iterdir()
    assert len(list(archived_export.glob("*.parquet"))) == 5

    (export_dir / "theirs.parquet").write_text("keep me")
    for target in (export_dir, tmp_path):
        with pytest.raises(FileExistsError, match="no export wrote"):
            export_parquet(spark.range(1), str(target), replace=True)
    assert (export_dir / "theirs.parquet").read_text() == "keep me"


def test_export_and_import_round_trip(spark, tmp_path):
    people = [
        make_stored_person(),
        make_stored_person(),
        make_stored_person(city="", email=None, gender="é\n"),
    ]
    df = make_dataframe(spark, people, PERSONS_SCHEMA)
    export_dir = str(tmp_path / "missing" / "parents" / "export")
    assert [
        export_parquet(df, export_dir),
        export_parquet(df.repartition(2), export_dir),
    ] == [3, 3]
    persons_table = Table(spark, str(tmp_path / "persons"), PERSONS_SCHEMA)
    assert import_parquet(persons_table, export_dir) == ImportCounts(3, 3)
    assert collect_sorted_rows(persons_table.read()) == collect_sorted_rows(df)
    assert import_parquet(persons_table, export_dir) == ImportCounts(3, 6)


def test_empty_export_preserves_schema(spark, tmp_path):
    assert (
        export_parquet(
            make_dataframe(spark, [], PERSONS_SCHEMA), str(tmp_path / "export")
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "export")).schema == PERSONS_SCHEMA


def test_export_does_not_overwrite_existing_data_by_default(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    export_parquet(
        make_dataframe(spark, [("a", None)], "x string, y string"),
        str(tmp_path / "export"),
    )
    for target in (tmp_path, tmp_path / "notes.txt", tmp_path / "export"):
        with pytest.raises(FileExistsError):
            export_parquet(
                make_dataframe(spark, [(None, "a")], "x string, y string"), str(target)
            )
    assert (tmp_path / "notes.txt").read_text() == "keep me"
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "export"))) == [
        ("a", None)
    ]


def test_invalid_import_raises_and_leaves_table_unchanged(spark, table, tmp_path):
    (tmp_path / "broken.parquet").write_text("made up for the test: this isn't Parquet")
    spark.range(1).write.parquet(str(tmp_path / "unrelated"))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        import_parquet(table, str(tmp_path / "absent.parquet"))
    with pytest.raises(Exception, match="broken.parquet"):
        import_parquet(table, str(tmp_path / "broken.parquet"))
    with pytest.raises(ValueError, match="none of the table's columns"):
        import_parquet(table, str(tmp_path / "unrelated"))
    assert table.loads() == []


def test_schemas_are_compared_by_name():
    assert not compare_schemas(struct_of(N=BIGINT, key=STRING), COUNTS_SCHEMA)
    differences = compare_schemas(struct_of(n=STRING, site=STRING), COUNTS_SCHEMA)
    assert differences == SchemaDifferences(
        missing=("key",), extra=("site",), retyped=("n",)
    )


def test_write_text_overwrites_file_but_not_directory(spark, tmp_path):
    for text in ("first", "é"):
        files.write_text(spark, str(tmp_path / "new" / "file.json"), text)
    assert (tmp_path / "new" / "file.json").read_text(encoding="utf-8") == "é"
    assert files.list_names(spark, str(tmp_path / "new")) == ["file.json"]
    with pytest.raises(IsADirectoryError):
        files.write_text(spark, str(tmp_path / "new"), "text")


def test_materialized_writes_to_shared_dir_and_cleans_up(spark):
    shared_dir = files.qualify_path(spark, workspace.get_shared_dir(spark))
    with workspace.materialized(spark.range(3)) as df:
        path, *_ = (files.qualify_path(spark, name) for name in df.inputFiles())
        assert path.startswith(shared_dir) and df.count() == 3
    assert not files.exists(spark, path)


def test_advance_deletes_previous_iteration(spark):
    state = workspace.IterationState()
    first_df = state.advance(spark.range(3))
    second_df = state.advance(first_df.filter("id > 0"))
    assert second_df.count() == 2 and not files.exists(spark, first_df.inputFiles()[0])


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
