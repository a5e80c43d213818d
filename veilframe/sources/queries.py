"""Named queries for paginated reads, response decoding, and Parquet import and export."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import arrays_zip, col, count, inline, lit, sequence

from veilframe.anonymize.sensitivity import profile_columns
from veilframe.dataset import (
    read_table,
    load_recorded_runs,
    table_path,
    create_working_copy,
)
from veilframe.functions.dates import birth_date
from veilframe.records import filter_people
from veilframe.schemas import PERSONS_SCHEMA
from veilframe.sources.envelopes import (
    bad_responses,
    observe_response_counts,
    decode_persons,
    parse_envelopes,
)
from veilframe.sources.exchange import export_parquet, import_parquet
from veilframe.sources.paging import fetch_persons, read_pages
from veilframe.sources.tables import Table
from veilframe.workspace import materialize, make_output_path

log = logging.getLogger(__name__)


def paged_source_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request each planned page from the recorded service, with retries, and return its outcome."""
    return read_pages(*load_recorded_runs(spark, data_dir))


def source_paged_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch person records from the recorded service, using one response per planned page."""
    return fetch_persons(*load_recorded_runs(spark, data_dir), skip_failed_pages=True)


def source_filters(
    spark: SparkSession,
    data_dir: str,
    gender: str = "female",
    birthday_start: dt.date = dt.date(1950, 1, 1),
) -> DataFrame:
    """Return raw records with the given gender and a birth date on or after ``birthday_start``."""
    persons = filter_people(
        read_table(spark, data_dir, "raw_persons"), gender, birthday_start
    )
    birth_date_col = birth_date(col("birthday")).alias("birth_date")
    return persons.select("record_id", "gender", birth_date_col, "address.country")


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every element of every valid response into a flat, typed person record.

    Invalid responses are counted in the same pass, and the count is logged.
    """
    envelopes = parse_envelopes(read_table(spark, data_dir, "api_responses"))
    counts = Observation()
    persons = materialize(
        decode_persons(
            observe_response_counts(envelopes, counts), carry=["response_id"]
        )
    )
    log.info("%(bad_responses)d of %(responses)d responses aren't good", counts.get)
    return persons


def envelope_errors(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the invalid responses and their errors. With ``strict``, raise on the first one."""
    return bad_responses(
        parse_envelopes(read_table(spark, data_dir, "api_responses"), strict)
    )


def table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call ``create`` on an existing persons table, and profile the preserved rows."""
    existing = create_working_copy(spark, data_dir, make_output_path(spark, "create"))
    return profile_columns(Table(spark, existing.path, PERSONS_SCHEMA).create().read())


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append three loads, the last a duplicate of the second, and report rows written per load."""
    persons = Table(spark, make_output_path(spark, "persons"), PERSONS_SCHEMA)
    loads = ["stored_persons", "incoming_persons", "incoming_persons"]
    row_counts = [
        persons.append(read_table(spark, data_dir, load), load) for load in loads
    ]
    append_stats = arrays_zip(
        sequence(lit(1), lit(len(loads))).alias("append_no"),
        lit(loads).alias("load"),
        lit(row_counts).cast("array<bigint>").alias("stored_rows"),
    )
    total = persons.read().agg(count("*").alias("table_rows"))
    return total.select(inline(append_stats), "table_rows")


def parquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored persons to Parquet for sharing, and read the export back."""
    export_path = f"{make_output_path(spark, 'export')}/persons"
    export_parquet(read_table(spark, data_dir, "stored_persons"), export_path)
    return spark.read.parquet(export_path)


def export_after_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the persons, append other sites' rows, replace the export, and return its rows."""
    output_dir = make_output_path(spark, "export")
    persons = create_working_copy(spark, data_dir, output_dir)
    export_path = f"{output_dir}/shared/persons"
    export_parquet(persons.read(), export_path)
    import_parquet(persons, table_path(data_dir, "incoming_persons"))
    export_parquet(persons.read(), export_path, replace=True)
    return spark.read.parquet(export_path)


def parquet_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append other sites' export to the persons table by column name, and return the table."""
    persons = create_working_copy(spark, data_dir, make_output_path(spark, "import"))
    import_parquet(persons, table_path(data_dir, "incoming_persons"))
    return persons.read()
