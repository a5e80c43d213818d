import datetime as dt
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests import plain
from tests.samples import (
    BASE_TIMESTAMP,
    make_response_body,
    make_dataframe,
    make_json_person,
    make_raw_record,
    response,
    run,
)
from tests.support import collect_sorted_rows, read_folder_as_text
from veilframe.dataset import AS_OF, PRIVACY_SETTINGS, build_job_settings, table_path
from veilframe.functions.keyed import keyed_hash
from veilframe.plans import merges
from veilframe.plans.queries import latest_person_upsert
from veilframe.plans.runs import failed_runs, run_batch, run_scheduled
from veilframe.schemas import (
    PERSONS_SCHEMA,
    RAW_RECORDS_SCHEMA,
    RESPONSES_SCHEMA,
    RUNS_SCHEMA,
)
from veilframe.session import (
    REDACTION_SETTING,
    SECRET_SETTING,
    redact_keys,
    get_or_create_secret,
    session_settings,
)
from veilframe.sources.paging import RecordedService
from veilframe.sources.tables import Table

PLANNED_RUNS = [run(1, 1001), run(2, 1001), run(3, 5), run(4, 0)]
LANDED_RESPONSES = [
    response(1, 1, 1, people=7),
    response(1, 1, 2, people=2),
    response(
        1,
        2,
        1,
        body=make_response_body([make_json_person(), make_json_person(latitude="1.5")]),
    ),
    response(1, 3, 1, people=7),
    response(2, 1, 1, people=4),
    response(2, 2, 1, body='{"status": "ERROR", "message": "Quota used up"}'),
]


@pytest.fixture
def job(tmp_path):
    return build_job_settings(str(tmp_path))


def start(job_function, spark, job, responses=LANDED_RESPONSES):
    service = RecordedService(make_dataframe(spark, responses, RESPONSES_SCHEMA))
    return job_function(make_dataframe(spark, PLANNED_RUNS, RUNS_SCHEMA), service, job)


def read_reported_user_count(job):
    return json.loads(Path(job.report_path).read_text())["country_stats"][0][
        "user_count"
    ]


def test_run_batch_appends_complete_runs_and_reports_failures(spark, job, tmp_path):
    outcomes_df = start(run_batch, spark, job)
    assert collect_sorted_rows(failed_runs(outcomes_df)) == [
        (2, 2, "api_error", "Quota used up"),
        (3, 1, "missing", None),
    ]
    assert read_reported_user_count(job) == 3
    start(run_batch, spark, job)
    assert (
        read_reported_user_count(job)
        == Table(spark, job.table_path, PERSONS_SCHEMA).read().count()
        == 6
    )
    output_text = read_folder_as_text(tmp_path)
    assert "Tarnby" in output_text
    assert not any(
        pii in output_text for pii in ("swina", "rackwold", "Quillon", "1990-03-15")
    )


def test_run_scheduled_skips_stored_runs_and_retries_failed_runs_on_restart(spark, job):
    def run_and_summarize(responses):
        outcomes_df = start(run_scheduled, spark, job, responses)
        return collect_sorted_rows(
            outcomes_df.select(
                "run_id", "fetched_records", "stored_records", "table_rows"
            )
        )

    assert run_and_summarize(LANDED_RESPONSES) == [
        (1, 4, 3, 3),
        (2, 0, 0, 3),
        (3, 0, 0, 3),
        (4, 0, 0, 3),
    ]
    responses_with_retry = [*LANDED_RESPONSES, response(2, 2, 2)]
    assert run_and_summarize(responses_with_retry) == [
        (1, 4, 3, 3),
        (2, 5, 5, 8),
        (3, 0, 0, 8),
        (4, 0, 0, 8),
    ]
    assert (
        read_reported_user_count(job)
        == Table(spark, job.table_path, PERSONS_SCHEMA).read().count()
        == 8
    )


def test_run_scheduled_parses_only_final_attempts_of_pending_runs(spark, job, tmp_path):
    landing_path = str(tmp_path / "landed")
    make_dataframe(
        spark, [*LANDED_RESPONSES, response(9)], RESPONSES_SCHEMA
    ).write.parquet(landing_path)

    def run_and_count_stored(runs, readable_ids):
        body = when(col("response_id").isin(readable_ids), col("body"))
        guarded_body = body.otherwise(raise_error("This body must not be read"))
        service = RecordedService(
            spark.read.parquet(landing_path).withColumn("body", guarded_body)
        )
        outcomes_df = run_scheduled(
            make_dataframe(spark, runs, RUNS_SCHEMA), service, job
        )
        return collect_sorted_rows(outcomes_df.select("run_id", "stored_records"))

    assert run_and_count_stored(PLANNED_RUNS[:1], readable_ids=[10102, 10201]) == [
        (1, 3)
    ]
    assert run_and_count_stored(PLANNED_RUNS[:1], readable_ids=[]) == [(1, 3)]
    assert run_and_count_stored([PLANNED_RUNS[0], run(9, 1)], readable_ids=[90101]) == [
        (1, 3),
        (9, 1),
    ]


def test_merge_daily_counts_includes_late_records_and_is_idempotent(spark, tmp_path):
    loads = {
        1: [make_raw_record(1), make_raw_record(2, fetched_at=None)],
        2: [make_raw_record(3)] * 2,
    }
    for load_no in (1, 2, 1, 2):
        table = merges.daily_counts_table(spark, str(tmp_path))
        merges.merge_daily_counts(
            table, make_dataframe(spark, loads[load_no], RAW_RECORDS_SCHEMA), load_no
        )
    assert collect_sorted_rows(table.read().drop("country", "email_provider")) == [
        (None, 1, 1, 1),
        (BASE_TIMESTAMP.date(), 2, 1, 2),
    ]


@pytest.mark.parametrize("data", ["sample_dir", "rough_dir"])
def test_latest_person_upsert_matches_python_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    records_by_mailbox = {}
    for record in pq.read_table(table_path(data_dir, "raw_persons")).to_pylist():
        if record["address"] and (mailbox := plain.mailbox(record["email"])):
            records_by_mailbox.setdefault(mailbox, {})[record["record_id"]] = record
    expected = []
    for records in records_by_mailbox.values():
        min_timestamp = dt.datetime.min.replace(tzinfo=dt.timezone.utc)
        latest = max(
            records.values(),
            key=lambda r: (r["fetched_at"] or min_timestamp, r["record_id"]),
        )
        passthrough_fields = (
            latest["record_id"],
            latest["gender"],
            latest["address"]["country"],
        )
        generalized_fields = (
            plain.provider(latest["email"]),
            plain.age_band(latest["birthday"], AS_OF),
        )
        expected.append((*passthrough_fields, *generalized_fields, len(records)))

    latest_df = latest_person_upsert(spark, data_dir)
    assert collect_sorted_rows(latest_df.drop("person_key")) == sorted(expected)
    assert latest_df.select("person_key").distinct().count() == len(expected)


def test_pseudonyms_depend_on_secret_and_raw_emails_are_not_stored(spark, tmp_path):
    def upsert_and_get_pseudonym(folder, secret, email):
        table = merges.latest_persons_table(spark, str(tmp_path / folder))
        raw_df = make_dataframe(
            spark, [make_raw_record(1, email=email)], RAW_RECORDS_SCHEMA
        )
        merges.upsert_latest_persons(table, raw_df, 1, secret, PRIVACY_SETTINGS)
        return table.read().first().person_key

    # These are dummy secrets used only in this test.
    pseudonym = upsert_and_get_pseudonym("a", "one secret", "oswina@b.test")
    assert pseudonym == upsert_and_get_pseudonym("b", "one secret", " OSWINA@b.test")
    assert pseudonym != upsert_and_get_pseudonym("c", "another secret", "oswina@b.test")
    assert "oswina" not in read_folder_as_text(tmp_path).lower()


def test_secret_is_stable_per_session_and_configurable(spark):
    assert (
        get_or_create_secret(spark)
        == get_or_create_secret(spark)
        != get_or_create_secret(spark.newSession())
    )
    with session_settings(spark, {SECRET_SETTING: "made up for the test"}):
        assert get_or_create_secret(spark) == "made up for the test"


def test_redact_keys_hides_keys_in_plans_and_preserves_custom_redaction(spark, capsys):
    with session_settings(spark, {REDACTION_SETTING: "theirs"}), redact_keys(spark):
        spark.range(1).select(keyed_hash("made up", lit("theirs"), col("id"))).explain()
    plan = capsys.readouterr().out
    assert "sha2" in plan and "key:" not in plan and "theirs" not in plan
