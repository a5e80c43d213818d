import datetime as dt
from dataclasses import replace
from pathlib import Path

import pytest

from tests.samples import (
    BASE_TIMESTAMP,
    make_dataframe,
    make_raw_record,
    make_stored_person,
)
from tests.support import collect_sorted_rows, read_folder_as_text
from veilframe.anonymize.policy import mask_identifiers
from veilframe.dataset import PRIVACY_SETTINGS, build_job_settings
from veilframe.quality.raw_audit import (
    find_residual_identifiers,
    detect_volume_anomalies,
)
from veilframe.quality.repair import repair_table
from veilframe.quality.validation import import_with_quarantine, validate_persons
from veilframe.reporting.cumulative import refresh_report
from veilframe.schemas import COUNTRIES_SCHEMA, PERSONS_SCHEMA, RAW_RECORDS_SCHEMA
from veilframe.sources import files
from veilframe.sources.tables import Table


def test_volume_anomalies_include_empty_days_and_spikes(spark):
    counts_by_country = {"Quiet": [8, 8, 0, 9], "Loud": [1, 2, 3, 30]}
    arrivals = [
        {"country": country, "fetched_at": BASE_TIMESTAMP + dt.timedelta(day)}
        for country, daily_counts in counts_by_country.items()
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    raw_df = make_dataframe(
        spark,
        [make_raw_record(n, **overrides) for n, overrides in enumerate(arrivals)],
        RAW_RECORDS_SCHEMA,
    )
    assert collect_sorted_rows(detect_volume_anomalies(raw_df)) == [
        ("Loud", dt.date(2025, 5, 4), 30, 2.5, 1.0, 27.5),
        ("Quiet", dt.date(2025, 5, 3), 0, 8.0, 0.5, -8.0),
    ]


def test_residual_identifiers_match_literal_substrings_of_retained_fields(spark):
    records = [
        make_raw_record(1, city="x" * 50_000 + "OSWINA"),
        make_raw_record(2, email="a@brackwold-40917.test"),
        make_raw_record(3, firstname="Änne", city="änne"),
        make_raw_record(4, firstname="T.rn", lastname="arn"),
        make_raw_record(5, email="a@oswina@b.test"),
    ]
    assert collect_sorted_rows(
        find_residual_identifiers(
            make_dataframe(spark, records * 2, RAW_RECORDS_SCHEMA)
        )
    ) == [
        (1, "city", "firstname"),
        (2, "email", "lastname"),
        (2, "email", "zipcode"),
    ]


def test_validation_reports_missing_and_extra_columns(spark, caplog):
    persons_df = make_dataframe(spark, [], PERSONS_SCHEMA)
    countries_df = make_dataframe(spark, [], COUNTRIES_SCHEMA)
    with pytest.raises(ValueError, match="missing=.'website',"):
        validate_persons(persons_df.drop("website"), countries_df)
    validate_persons(
        persons_df.withColumn("nickname", persons_df.firstname), countries_df
    )
    assert "extra=('nickname',)" in caplog.text


def test_import_routes_each_row_to_table_or_quarantine_exactly_once(
    spark, tmp_path, caplog
):
    export_path = str(tmp_path / "export")
    quarantine_path = tmp_path / "quarantine"
    people = [
        make_stored_person(),
        make_stored_person(phone="555", email="a@b"),
        make_stored_person(birthday=""),
    ]
    make_dataframe(spark, people, PERSONS_SCHEMA).drop("website").write.parquet(
        export_path
    )
    persons_table = Table(spark, str(tmp_path / "persons"), PERSONS_SCHEMA)
    with caplog.at_level("INFO", "veilframe"):
        summary_df = import_with_quarantine(
            persons_table, export_path, str(quarantine_path), load="may"
        )
        rerun_summary_df = import_with_quarantine(
            persons_table, export_path, str(quarantine_path), load="may"
        )
    assert collect_sorted_rows(summary_df) == [
        ("birthday_not_band", 1),
        ("imported", 1),
        ("unmasked_identifier", 1),
    ]
    assert collect_sorted_rows(rerun_summary_df) == []
    assert "missing=('website',)" in caplog.text
    assert collect_sorted_rows(persons_table.read()) == [
        tuple(make_stored_person(website=None).values())
    ]
    quarantined_df = spark.read.parquet(str(quarantine_path / "may")).select(
        "phone", "reason"
    )
    assert collect_sorted_rows(quarantined_df) == [
        ("****", "birthday_not_band"),
        ("555", "unmasked_identifier"),
    ]


def test_masking_removes_identifiers_regardless_of_column_name(spark):
    # Synthetic data, not a real person.
    unmasked_person = {
        "streetName": "Elm Street",
        "buildingNumber": "12",
        "Phone": "555",
        "nickname": "Ossi",
        "EMAIL": "oswina@b.test",
        "birthday": "1990-03-15",
        "city": "Tarnby",
        "Source_Site": "north",
    }
    export_df = make_dataframe(
        spark,
        [unmasked_person],
        ", ".join(f"{name} string" for name in unmasked_person),
    )
    masked_df = mask_identifiers(
        export_df, PRIVACY_SETTINGS, also_keep=["source_site", "phone"]
    )
    assert masked_df.first().asDict() == {
        **{
            "city": "Tarnby",
            "email": "b.test",
            "birthday": "[30-40]",
            "source_site": "north",
        },
        **dict.fromkeys(["phone", "streetname", "buildingnumber"], "****"),
    }


def test_repair_recovers_from_crash_and_masks_all_identifiers(
    spark, tmp_path, monkeypatch
):
    job = replace(build_job_settings(str(tmp_path / "with space")), database="repaired")
    persons_table = Table(spark, job.table_path, PERSONS_SCHEMA)
    unmasked_person = make_stored_person(
        email="oswina@b.test", birthday="1990-03-15", phone="", image=None
    )
    notes_df = make_dataframe(spark, [("kept",)], "note string")
    persons_table.append(
        make_dataframe(spark, [make_stored_person(email="****@****")], PERSONS_SCHEMA),
        "clean",
    )
    for load in ("first", "second"):
        persons_table.append(
            make_dataframe(spark, [unmasked_person] * 2, PERSONS_SCHEMA),
            load,
            {"notes": notes_df},
        )
    refresh_report(persons_table, job.report_path, job.report)
    clean_files = set(persons_table.read_loads(["clean"]).inputFiles())
    original_move = files.move

    def move_or_fail(session, source, target):
        if source.endswith("_rewritten/first"):
            raise OSError("crash made up for the test")
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(files, "move", move_or_fail)
        repair_table(persons_table, job)
    repair_counts = repair_table(persons_table, job)
    assert {name: n for name, n in repair_counts.items() if n} == {
        "email": 2,
        "birthday": 2,
        "phone": 2,
    }

    expected_row = tuple(make_stored_person(email="b.test", image=None).values())
    assert collect_sorted_rows(persons_table.read())[1:] == [expected_row] * 4
    assert clean_files <= set(persons_table.read().inputFiles())
    assert persons_table.read_attachments("notes", notes_df.schema).count() == 2
    assert (
        "oswina"
        not in read_folder_as_text(Path(persons_table.path))
        + Path(job.report_path).read_text()
    )
    assert collect_sorted_rows(spark.table("repaired.email_provider_stats"))[1] == (
        "b.test",
        4,
        80.0,
    )
    assert not any(repair_table(persons_table, job).values())
