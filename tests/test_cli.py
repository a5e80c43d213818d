import json

import pyarrow.parquet as pq
import pytest

from tests.samples import make_dataframe, response
from veilframe import cli
from veilframe.schemas import PERSONS_SCHEMA, RESPONSES_SCHEMA
from veilframe.sources.http_service import HttpService
from veilframe.sources.paging import RecordedService


@pytest.fixture(autouse=True)
def offline_service(spark, monkeypatch):
    """Stub the HTTP service with a fixed response containing three synthetic persons for run 1."""
    responses_df = make_dataframe(spark, [response(1, people=3)], RESPONSES_SCHEMA)
    monkeypatch.setattr(HttpService, "respond", lambda *_: responses_df)
    monkeypatch.setattr(HttpService, "answer", RecordedService(responses_df).answer)


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Provide a CLI runner that replaces {} with a temp directory and returns (exit code, stdout)."""

    def run_cli(command_line, *extra_args):
        exit_code = cli.main(
            [arg.format(tmp_path) for arg in command_line.split()] + list(extra_args),
            spark,
        )
        return exit_code, capsys.readouterr().out

    return run_cli


def test_run_prints_summary_and_exits_nonzero_on_failure(command, tmp_path):
    command_line = "run --service https://service.invalid --table {}/t --report {}/r.json --persons 3"

    exit_code, output = command(f"{command_line} --run-id 1 --provider mailbay.example")
    assert (exit_code, json.loads(output)["stored_records"]) == (0, 3)
    assert (
        json.loads((tmp_path / "r.json").read_text())["germany_gmail_percentage"]
        == 100.0
    )
    exit_code, output = command(f"{command_line} --run-id 2")
    assert (exit_code, json.loads(output)["problem"]) == (1, "missing")


def test_fetch_ingest_export_import_and_report_end_to_end(command, tmp_path):
    command("fetch --service https://service.invalid --landing {}/in")
    command(
        "ingest --landing {}/in --table {}/t --report {}/r.json --progress {}/p --set-aside {}/bad"
        " --as-of 2055-01-01 --jitter radius"
    )
    assert command("export --table {}/t {}/export") == (0, "Exported 3 rows\n")
    assert pq.read_table(tmp_path / "export").column_names == PERSONS_SCHEMA.names
    command("import --table {}/other {}/export")
    command("import --table {}/other {}/export --quarantine {}/refused")
    command("report --table {}/other --report {}/other.json --provider mailbay.example")
    assert json.loads((tmp_path / "other.json").read_text())["seniors_with_gmail"] == 6

    sql = "SELECT * FROM country_stats WHERE user_count > :least"
    _, output = command("sql --table {}/other", sql, "--parameters", '{"least": 3}')
    assert "|Germany|6 " in output


def test_named_query_writes_full_result(command, rough_dir, tmp_path):
    command("query custom_policy_customers --out {}/result --data", rough_dir)
    assert pq.read_table(tmp_path / "result")["c_name"].to_pylist() == ["****"] * 10


def test_missing_table_fails_without_writing_report(command, tmp_path):
    assert command("report --table {}/absent --report {}/r.json") == (1, "")
    assert list(tmp_path.iterdir()) == []
