"""Command-line interface for manual and scheduled runs. Spark configuration comes from spark-submit."""

import argparse
import datetime as dt
import json
import logging
import sys
import time
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from veilframe.anonymize.policy import PrivacySettings
from veilframe.catalog import get_named_queries
from veilframe.functions.jitter import jitter_by_steps, jitter_within_radius
from veilframe.plans.runs import JobSettings, run_scheduled, create_single_run
from veilframe.quality.validation import import_with_quarantine
from veilframe.reporting.cumulative import refresh_report
from veilframe.reporting.questions import ReportSettings
from veilframe.reporting.views import define_views, run_sql
from veilframe.schemas import PERSONS_SCHEMA, RESPONSES_SCHEMA
from veilframe.session import build_session
from veilframe.sources import files
from veilframe.sources.exchange import export_parquet, import_parquet
from veilframe.sources.http_service import HttpService, land_responses
from veilframe.sources.paging import DEFAULT_BIRTHDAY_START, FetchSettings
from veilframe.sources.tables import Table
from veilframe.streaming.ingest import ingest_responses
from veilframe.streaming.runtime import LostProgressError, Progress, read_parquet_stream

_JITTER_METHODS = {"steps": jitter_by_steps, "radius": jitter_within_radius}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("veilframe").setLevel(logging.INFO)
    try:
        return args.command(spark or build_session(), args) or 0
    except (AnalysisException, LostProgressError, OSError, ValueError) as error:
        print(f"veilframe: {error}", file=sys.stderr)
        return 1


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Fetch, de-identify and store one run's person records, then write the report."""
    run_df, service, fetch_settings = _build_fetch_inputs(spark, args)
    result = (
        run_scheduled(run_df, service, _build_job_settings(args, fetch_settings))
        .drop("table_rows")
        .first()
    )
    print(json.dumps({**result.asDict(), "report_path": args.report}, default=str))
    return 0 if result.outcome == "stored" else 1


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch one run's raw responses into a landing folder."""
    run_df, service, fetch_settings = _build_fetch_inputs(spark, args)
    print(
        f"Landed {land_responses(run_df, service, args.landing, fetch_settings)} responses"
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """De-identify landed responses as a stream and keep the report current."""
    responses_df = read_parquet_stream(
        spark, args.landing, RESPONSES_SCHEMA, args.max_batch_bytes
    )
    checkpoint = Progress(args.progress, args.every, args.state_partitions)
    ingest_responses(
        responses_df, _build_job_settings(args), args.set_aside, checkpoint
    ).awaitTermination()


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the JSON report for a table."""
    refresh_report(
        _open_existing_table(spark, args.table),
        args.report,
        _build_report_settings(args),
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL over the table `persons` and its four views."""
    database = define_views(_open_existing_table(spark, args.table))
    _export_or_show(run_sql(spark, database, args.text, args.parameters), args)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a table to a Parquet folder."""
    df = _open_existing_table(spark, args.table).read()
    print(f"Exported {export_parquet(df, args.target, args.replace)} rows")


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a Parquet export to a table."""
    persons_table = Table(spark, args.table, PERSONS_SCHEMA)
    if args.quarantine:
        import_with_quarantine(persons_table, args.source, args.quarantine)
    else:
        import_parquet(persons_table, args.source)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data folder."""
    _export_or_show(get_named_queries()[args.name](spark, args.data), args)


def _build_fetch_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, HttpService, FetchSettings]:
    return (
        create_single_run(
            spark, args.run_id, args.persons, args.gender, args.birthday_start
        ),
        HttpService(args.service, args.connections),
        FetchSettings(args.retries, args.backoff_factor, args.timeout, args.max_pause),
    )


def _build_job_settings(
    args: argparse.Namespace, fetch_settings: FetchSettings = FetchSettings()
) -> JobSettings:
    return JobSettings(
        args.table,
        args.report,
        fetch=fetch_settings,
        privacy=PrivacySettings(as_of=args.as_of, jitter=_JITTER_METHODS[args.jitter]),
        report=_build_report_settings(args),
    )


def _build_report_settings(args: argparse.Namespace) -> ReportSettings:
    return ReportSettings(provider=args.provider, country=args.country)


def _open_existing_table(spark: SparkSession, path: str) -> Table:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no table at {path}")
    return Table(spark, path, PERSONS_SCHEMA)


def _export_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        export_parquet(df, args.out)
    else:
        df.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="veilframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command, *option_groups, **parser_kwargs) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, **parser_kwargs
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser.add_argument)
        return subparser

    add(_run, _service_options, _table_option, _report_options, _privacy_options)
    add(_fetch, _service_options, _landing_option)
    add(
        _ingest,
        _landing_option,
        _table_option,
        _report_options,
        _privacy_options,
        _stream_options,
    )
    add(_report, _table_option, _report_options)

    export_parser = add(_export, _table_option)
    export_parser.add_argument("target", help="the export's folder")
    export_parser.add_argument(
        "--replace", action="store_true", help="take an earlier export's place"
    )

    import_parser = add(_import, _table_option)
    import_parser.add_argument("source", help="a Parquet file or folder")
    import_parser.add_argument(
        "--quarantine", help="set rows that aren't de-identified aside in here"
    )

    sql_parser = add(_sql, _table_option, _result_options)
    sql_parser.add_argument("text", help="Spark SQL, with :name for parameters")
    sql_parser.add_argument(
        "--parameters", type=json.loads, help="their values as a JSON object"
    )

    queries = get_named_queries()
    query_help = "\n".join(
        f"{name}\n    {q.__doc__.splitlines()[0]}" for name, q in queries.items()
    )
    formatter = argparse.RawDescriptionHelpFormatter
    query_parser = add(
        _query, _result_options, epilog=query_help, formatter_class=formatter
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder with one NAME.parquet per table"
    )
    return parser


def _table_option(add_argument: Callable) -> None:
    add_argument("--table", required=True, help="folder of the persons table")


def _landing_option(add_argument: Callable) -> None:
    add_argument("--landing", required=True, help="folder in which raw responses land")


def _service_options(add_argument: Callable) -> None:
    add_argument("--service", required=True, help="base URL of the web service")
    add_argument(
        "--run-id",
        type=int,
        default=int(time.time()),
        help="by default the current second",
    )
    add_argument("--persons", type=int, default=30_000, help="how many people to fetch")
    add_argument("--gender", default="", help="fetch this gender only")
    add_argument(
        "--birthday-start", default=DEFAULT_BIRTHDAY_START, help="earliest birth date"
    )
    add_argument(
        "--connections",
        type=int,
        default=HttpService.connections,
        help="requests at once",
    )
    add_argument(
        "--retries",
        type=int,
        default=FetchSettings.retries,
        help="further attempts per page",
    )
    add_argument(
        "--backoff-factor",
        type=float,
        default=FetchSettings.backoff_factor,
        help="first pause",
    )
    add_argument(
        "--timeout",
        type=float,
        default=FetchSettings.timeout_seconds,
        help="in seconds",
    )
    max_backoff = FetchSettings.longest_pause_seconds
    add_argument(
        "--max-pause",
        type=float,
        default=max_backoff,
        help="fail a page rather than wait longer",
    )


def _report_options(add_argument: Callable) -> None:
    add_argument("--report", required=True, help="path of the JSON report")
    add_argument(
        "--provider", default=ReportSettings.provider, help="the provider to ask about"
    )
    add_argument(
        "--country", default=ReportSettings.country, help="the country to ask about"
    )


def _privacy_options(add_argument: Callable) -> None:
    add_argument(
        "--as-of",
        type=dt.date.fromisoformat,
        help="day on which ages are taken, or today",
    )
    add_argument(
        "--jitter",
        choices=_JITTER_METHODS,
        default="steps",
        help="how coordinates are blurred",
    )


def _stream_options(add_argument: Callable) -> None:
    add_argument("--progress", required=True, help="checkpoint folder of this stream")
    add_argument(
        "--set-aside", required=True, help="folder that lists the bad responses"
    )
    add_argument("--every", help='keep running at an interval such as "30 minutes"')
    add_argument(
        "--max-batch-bytes", type=int, help="cut a backlog into batches of this size"
    )
    add_argument(
        "--state-partitions",
        type=int,
        default=Progress.state_partitions,
        help="fixed for good",
    )


def _result_options(add_argument: Callable) -> None:
    add_argument("--out", help="write the whole result to this new Parquet folder")
    add_argument(
        "--show", type=int, default=20, help="how many rows to print without --out"
    )
