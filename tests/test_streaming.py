"""Tests for streaming jobs under restarts, crashes between writes, and late or duplicate input."""

import datetime as dt
import json
import os
import re
import uuid
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import (
    BASE_TIMESTAMP,
    make_arrow_table,
    make_json_person,
    make_raw_record,
    response,
    run,
)
from tests.support import collect_sorted_rows, read_folder_as_text
from veilframe.dataset import PRIVACY_SETTINGS, REPORT_SETTINGS, build_job_settings
from veilframe.schemas import (
    JSON_LINES_SCHEMA,
    RAW_RECORDS_SCHEMA,
    RESPONSES_SCHEMA,
    RUNS_SCHEMA,
)
from veilframe.sources.tables import KeyedTable, Table
from veilframe.streaming import completion, ingest, running_report, threshold, windows
from veilframe.streaming.runtime import LostProgressError, Progress, read_parquet_stream


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def progress(out):
    return Progress(str(out / "progress"), state_partitions=3)


@pytest.fixture
def land(spark, tmp_path):
    """Provide a helper that appends rows to a per-schema landing directory and returns its stream."""

    def append_rows(rows, schema):
        landing_dir = tmp_path / f"landed-{schema.names[0]}"
        landing_dir.mkdir(exist_ok=True)
        if rows:
            pq.write_table(
                make_arrow_table(rows, schema),
                landing_dir / f"{uuid.uuid4().hex}.parquet",
            )
        return read_parquet_stream(spark, str(landing_dir), schema)

    return append_rows


@pytest.fixture
def stored(spark, out):
    """Provide a helper that collects the selected columns from all loads of an output table."""

    def read_rows(table_name, *columns):
        df = spark.read.parquet(str(out / table_name), recursiveFileLookup=True)
        return collect_sorted_rows(df.select(*columns))

    return read_rows


@contextmanager
def crash_after(table_class, method_name):
    """Inject a crash after the first call to the given write method and expect the query to fail."""
    original_write = getattr(table_class, method_name)

    def write_and_crash(*args):
        original_write(*args)
        raise OSError("crash made up for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(table_class, method_name, write_and_crash)
        with pytest.raises(StreamingQueryException, match="crash made up"):
            yield


def test_ingest_recovers_from_crash_and_refreshes_views_and_report(
    spark, land, stored, out, progress
):
    job = replace(build_job_settings(str(out)), database="ingested")

    def process(*responses, checkpoint=progress):
        stream = land(responses, RESPONSES_SCHEMA)
        ingest.ingest_responses(
            stream, job, str(out / "bad"), checkpoint
        ).awaitTermination()

    process(response(1, people=2))
    with crash_after(Table, "append"):
        process(response(2), response(3, http_status=503))
    process()
    process()
    assert stored("persons", "response_id", "record_no") == [
        (10101, 0),
        (10101, 1),
        (20101, 0),
    ]
    assert stored("bad", "run_id", "problem") == [(3, "http_error")]
    assert collect_sorted_rows(spark.table("ingested.country_stats")) == [
        ("Germany", 3, 100.0)
    ]
    assert (
        json.loads(Path(job.report_path).read_text())["country_stats"][0]["user_count"]
        == 3
    )
    assert "rackwold" not in read_folder_as_text(out)
    with pytest.raises(LostProgressError):
        process(checkpoint=Progress(str(out / "new-progress")))


def test_ingests_files_with_old_modification_times(
    land, stored, out, progress, tmp_path
):
    for record_id, mtime in ((1, 2e9), (2, 1e9)):
        stream = land([make_raw_record(record_id)], RAW_RECORDS_SCHEMA)
        for landed_file in tmp_path.glob("landed-*/*"):
            os.utime(landed_file, (mtime, mtime))
        ingest.ingest_distinct_records(
            stream, str(out / "t"), PRIVACY_SETTINGS, progress
        ).awaitTermination()
    assert stored("t", "record_id") == [(1,), (2,)]


def test_rejects_checkpoint_older_than_table(spark, land, out, progress):
    table = Table(spark, str(out / "records"), ingest.DISTINCT_RECORDS_SCHEMA)

    def process():
        stream = land([make_raw_record(1)], RAW_RECORDS_SCHEMA)
        ingest.ingest_distinct_records(
            stream, table.path, PRIVACY_SETTINGS, progress
        ).awaitTermination()

    process()
    table.append(table.read(), "batch-0000000007")
    with pytest.raises(LostProgressError):
        process()


def test_json_lines_are_stored_or_quarantined_exactly_once_after_crash(
    land, stored, out, progress
):
    def process(*lines):
        stream = land(lines, JSON_LINES_SCHEMA)
        paths = (str(out / "persons"), str(out / "quarantine"))
        ingest.ingest_json_lines(
            stream, *paths, PRIVACY_SETTINGS, progress
        ).awaitTermination()

    person_json = json.dumps(make_json_person())
    with crash_after(Table, "append"):
        process((1, BASE_TIMESTAMP, person_json), (2, BASE_TIMESTAMP, person_json[:-1]))
    process((3, BASE_TIMESTAMP, person_json))
    assert stored("persons", "line_id") == [(1,), (3,)]
    assert stored("quarantine", "line_id", "reason") == [(2, "not_object")]
    assert "rackwold" not in read_folder_as_text(out)


def test_deduplicates_records_after_crash_and_age_group_change(
    land, stored, out, progress
):
    def process(record_ids, privacy_settings=PRIVACY_SETTINGS):
        stream = land(
            [make_raw_record(n, fetched_at=None) for n in record_ids],
            RAW_RECORDS_SCHEMA,
        )
        ingest.ingest_distinct_records(
            stream, str(out / "t"), privacy_settings, progress
        ).awaitTermination()

    with crash_after(Table, "append"):
        process([1, 1, 2])
    process([])
    process([2, 3], replace(PRIVACY_SETTINGS, as_of=dt.date(2030, 6, 1)))
    assert stored("t", "record_id", "age_group") == [
        (1, "[30-40]"),
        (2, "[30-40]"),
        (3, "[40-50]"),
    ]


def test_records_are_buffered_until_group_reaches_min_size(land, stored, out, progress):
    def process(*record_ids):
        records = [
            make_raw_record(n, city=None if n < 100 else "Elsewhere")
            for n in record_ids
        ]
        stream = land(records, RAW_RECORDS_SCHEMA)
        threshold.release_in_groups(
            stream, str(out / "t"), PRIVACY_SETTINGS, progress
        ).awaitTermination()
        return [record_id for (record_id,) in stored("t", "record_id")]

    assert process(1, 2, 3, 3, 3, 100) == []
    with crash_after(Table, "append"):
        process(1, 4, 5, 101)
    assert len(stored("t", "record_id")) == 5
    with crash_after(KeyedTable, "upsert"):
        process()
    assert process(2, 6, 102, 103) == [1, 2, 3, 4, 5, 6]
    assert process(104) == [1, 2, 3, 4, 5, 6, 100, 101, 102, 103, 104]
    assert not any(
        pii in read_folder_as_text(out) for pii in ("rackwold", "1990-03-15")
    )


def test_running_report_counts_replayed_batch_once(land, out, progress):
    path = out / "report.json"

    def process(*records):
        stream = land(records, RAW_RECORDS_SCHEMA)
        query = running_report.report_continuously(
            stream, str(path), PRIVACY_SETTINGS, REPORT_SETTINGS, progress
        )
        query.awaitTermination()
        return json.loads(path.read_text())["germany_gmail_percentage"]

    assert process(make_raw_record(1), make_raw_record(2, address=None)) == 100.0
    with crash_after(KeyedTable, "upsert"):
        process(make_raw_record(3, email="oswina@b.test"))
    assert process() == 50.0
    assert not any(pii in read_folder_as_text(out) for pii in ("oswina", "1990-03-15"))


def test_late_row_updates_its_event_time_window(spark, land, out, progress):
    table = windows.arrival_counts_table(spark, str(out / "counts"))
    for minute_offsets in ([0, 30], [500_000], [29]):
        records = [
            make_raw_record(1, fetched_at=BASE_TIMESTAMP + dt.timedelta(minutes=m))
            for m in minute_offsets
        ]
        stream = land(records, RAW_RECORDS_SCHEMA)
        windows.count_arrivals(
            stream, table, PRIVACY_SETTINGS, REPORT_SETTINGS, progress
        ).awaitTermination()
    assert [row[2] for row in collect_sorted_rows(table.read())] == [2, 1, 1]


def test_run_completion_is_emitted_once_regardless_of_arrival_order(
    land, stored, out, progress
):
    def process(runs, responses):
        streams = land(runs, RUNS_SCHEMA), land(responses, RESPONSES_SCHEMA)
        completion.announce_completed_runs(
            *streams, str(out / "n"), progress
        ).awaitTermination()
        return stored("n", "run_id", "pages")

    assert process([run(1, 2001)], [response(1, 1), response(1, 4), response(2)]) == []
    with crash_after(KeyedTable, "upsert"):
        process(
            [run(2, 5)],
            [response(1, 1, 2), response(1, 2), response(1, 3, http_status=500)],
        )
    assert process([], [response(2, 1, 2)]) == [(2, 1)]
    assert process([], [response(1, 3, 2)]) == [(1, 3), (2, 1)]


def test_clock_rollback_causes_no_duplicate_or_premature_completions(
    land, stored, out, progress
):
    def process(runs, responses):
        streams = land(runs, RUNS_SCHEMA), land(responses, RESPONSES_SCHEMA)
        completion.announce_completed_runs(
            *streams, str(out / "n"), progress
        ).awaitTermination()
        return stored("n", "run_id")

    with crash_after(Table, "append"):
        process([run(1, 1), run(2, 2000)], [response(1), response(2)])
    # Replay the first batch with its timestamp one day ahead, so later batches see a clock rollback.
    offset_log = Path(progress.path, "offsets", "0")
    timestamp_ms = re.search(r'"batchTimestampMs":(\d+)', offset_log.read_text())[1]
    offset_log.write_text(
        offset_log.read_text().replace(
            timestamp_ms, str(int(timestamp_ms) + 86_400_000)
        )
    )
    offset_log.with_name(".0.crc").unlink()
    assert process([], []) == [(1,)]
    assert process([], [response(1, 1, 2), response(2, 1, 2)]) == [(1,)]
    assert process([], [response(2, 2)]) == [(1,), (2,)]
    partition_dirs = Path(progress.path, "state", "0").glob("[0-9]*")
    assert len(list(partition_dirs)) == progress.state_partitions
