import json
from collections import defaultdict
from dataclasses import replace
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import AnalysisException

from tests.samples import make_dataframe, make_stored_person
from tests.support import sort_rows, collect_sorted_rows
from veilframe.dataset import read_table
from veilframe.reporting import per_country, questions, views
from veilframe.reporting.cumulative import CumulativeReport
from veilframe.reporting.distributions import demographic_cube
from veilframe.reporting.questions import ReportSettings
from veilframe.reporting.report import build_report, load_report, save_report, tally
from veilframe.schemas import PERSONS_SCHEMA
from veilframe.sources.tables import Table

DEFAULT_SETTINGS = ReportSettings()


def make_persons_df(spark, *rows):
    records = [
        make_stored_person(**dict(zip(("country", "email", "birthday"), row)))
        for row in rows
    ]
    return make_dataframe(spark, records, PERSONS_SCHEMA)


@pytest.fixture
def few(spark):
    return make_persons_df(
        spark,
        ("Germany", "gmail.com", "[60-70]"),
        ("Germany", None, "[100-110]"),
        ("Germany", "b.test", "[20-30]"),
        (None, "gmail.com", "[110-120]"),
    )


@pytest.fixture
def persons(spark, tmp_path, few):
    table = Table(spark, str(tmp_path / "persons"), PERSONS_SCHEMA)
    table.append(few)
    return table


def test_report_is_saved_as_indented_json_object_preserving_nulls(spark, few, tmp_path):
    def make_stats(label, *entries):
        return [
            {label: name, "user_count": n, "percentage": 25.0 * n}
            for name, n in entries
        ]

    provider_counts = [("gmail.com", 2), ("b.test", 1), (None, 1)]
    age_counts = [(age, 1) for age in ("[100-110]", "[110-120]", "[20-30]", "[60-70]")]
    expected = {
        "germany_gmail_percentage": 33.33,
        "top_gmail_countries": [
            {"rank": 1, "country": "Germany", "user_count": 1},
            {"rank": 1, "country": None, "user_count": 1},
        ],
        "seniors_with_gmail": 1,
        "email_provider_stats": make_stats("email_provider", *provider_counts),
        "country_stats": make_stats("country", ("Germany", 3), (None, 1)),
        "age_group_stats": make_stats("age_group", *age_counts),
    }
    path = tmp_path / "new" / "report.json"
    save_report(build_report(few), str(path))
    assert path.read_text() == json.dumps(expected, indent=2)
    assert load_report(spark, str(path)).first().asDict(recursive=True) == expected

    save_report(build_report(few.limit(0)), str(path))
    assert list(json.loads(path.read_text()).values()) == [0.0, [], 0, [], [], []]


def test_settings_can_disable_report_age_limits(spark):
    bands = [f"[{low}-{low + 10}]" for low in range(0, 130, 10)]
    persons_df = make_persons_df(
        spark, *(("Germany", "gmail.com", band) for band in [*bands, None])
    )
    default_report = build_report(persons_df).first()
    full_report = build_report(
        persons_df, replace(DEFAULT_SETTINGS, age_groups=None, senior_bands=None)
    ).first()
    assert [entry.age_group for entry in default_report.age_group_stats] == sorted(
        bands
    )[:10]
    assert [entry.age_group for entry in full_report.age_group_stats] == [
        *sorted(bands),
        None,
    ]
    assert (default_report.seniors_with_gmail, full_report.seniors_with_gmail) == (5, 7)


@pytest.mark.parametrize(("age", "counts"), [(60, (1, 2)), (70, (1, 1)), (55, (0, 2))])
def test_senior_age_threshold_is_configurable(few, age, counts):
    assert collect_sorted_rows(
        questions.seniors_with_provider(few, ReportSettings(senior_age=age))
    ) == [counts]


def test_views_match_dataframe_equivalents_and_are_sorted(spark, rough_dir, tmp_path):
    table = Table(spark, str(tmp_path), PERSONS_SCHEMA)
    table.append(read_table(spark, rough_dir, "stored_persons"))
    database = views.define_views(table)
    for view in views.REPORTING_VIEWS:
        view_df = spark.table(f"{database}.{view.name}")
        computed_df = view.compute(table.read())
        assert view_df.dtypes == computed_df.dtypes
        assert collect_sorted_rows(view_df) == collect_sorted_rows(computed_df)
        assert view_df.take(7) == view.head(computed_df, 7).drop("position").collect()


def test_views_reflect_appends_and_listing_excludes_temp_views(spark, persons, few):
    adults_view = views.View(
        "adults", "SELECT * FROM {table} WHERE birthday <> '[10-20]'"
    )
    spark.range(1).createOrReplaceTempView("passing")
    for _ in range(2):
        database = views.define_views(
            persons, "team_views", [adults_view, *views.REPORTING_VIEWS[:1]]
        )
    assert views.list_views(spark, database) == ["adults", "email_provider_stats"]
    assert spark.table("team_views.adults").count() == 4
    persons.append(few)
    assert spark.table("team_views.adults").count() == 8


def test_run_sql_binds_parameters_as_literals_and_propagates_errors(spark, persons):
    database = views.define_views(persons)
    query = "SELECT user_count FROM country_stats WHERE country = :country"
    assert collect_sorted_rows(
        views.run_sql(spark, database, query, {"country": "Germany"})
    ) == [(3,)]
    assert (
        collect_sorted_rows(
            views.run_sql(spark, database, query, {"country": "x' OR '{1}'='{1}"})
        )
        == []
    )
    with pytest.raises(AnalysisException, match="no_such_column"):
        views.run_sql(spark, database, "SELECT no_such_column FROM persons")
    assert spark.catalog.currentDatabase() == "default"


def compute_cumulative_counts(persons_table, settings):
    return CumulativeReport(persons_table, settings).tally()


def test_refresh_writes_only_changed_counts(spark, persons):
    compute_cumulative_counts(persons, DEFAULT_SETTINGS)
    persons.append(make_persons_df(spark, ("Germany", "new.test", "[30-40]")))
    latest_dir = max(
        Path(name).parent
        for name in compute_cumulative_counts(persons, DEFAULT_SETTINGS).inputFiles()
    )
    written_df = spark.read.parquet(str(latest_dir)).select("label")
    assert collect_sorted_rows(written_df) == [
        ("Germany",),
        ("[30-40]",),
        ("false",),
        ("new.test",),
    ]


def test_cumulative_counts_read_only_new_loads(persons, few):
    compute_cumulative_counts(persons, DEFAULT_SETTINGS)
    for processed_file in Path(persons.path).glob("load-*/*.parquet"):
        processed_file.write_text(
            "damaged for the test: reading this file again would fail"
        )
    persons.append(few)
    assert collect_sorted_rows(
        compute_cumulative_counts(persons, DEFAULT_SETTINGS)
    ) == collect_sorted_rows(tally(few.union(few), DEFAULT_SETTINGS))


def test_cumulative_counts_recompute_on_changed_settings_or_out_of_order_loads(
    persons, few
):
    compute_cumulative_counts(persons, DEFAULT_SETTINGS)
    persons.append(few, "a-name-that-sorts-first")
    for settings in (DEFAULT_SETTINGS, ReportSettings(provider="b.test")):
        expected_df = tally(persons.read(), settings)
        assert collect_sorted_rows(
            compute_cumulative_counts(persons, settings)
        ) == collect_sorted_rows(expected_df)


def test_publish_writes_one_report_per_country_and_replaces_previous_version(
    spark, few, tmp_path
):
    country_names = [
        "",
        ".",
        "../up",
        "a/b",
        "A/B",
        "_hidden",
        "x=1",
        "Île\n",
        "long " * 100,
    ]
    edge_cases_df = make_persons_df(
        spark, *((name, None, None) for name in country_names)
    )
    version_dir = per_country.publish_country_reports(
        per_country.country_reports(edge_cases_df, DEFAULT_SETTINGS), str(tmp_path)
    )
    documents = [
        json.loads(path.read_bytes()) for path in Path(version_dir).glob("*/*.json")
    ]
    assert sorted(document["country"] for document in documents) == sorted(
        country_names
    )
    assert (documents[0]["top_providers"], documents[0]["top_age_group"]) == ([], None)

    per_country.publish_country_reports(
        per_country.country_reports(few, DEFAULT_SETTINGS), str(tmp_path)
    )
    assert collect_sorted_rows(
        per_country.read_country_reports(spark, str(tmp_path))
    ) == [("Germany", 3, 1, 33.33, 1, ["b.test", "gmail.com"], "Tarnby", "[100-110]")]
    assert len(list(tmp_path.rglob("*.json"))) == 1


@pytest.mark.parametrize("count", [0, 200])
def test_cube_counts_distinct_providers_per_group_with_nulls_and_duplicates(
    spark, count
):
    rng = Random(0)
    columns = ("country", "city", "gender", "birthday", "email")
    rows = [rng.choices([None, "", "a", "A "], k=5) for _ in range(count)] * 2
    groups = defaultdict(list)
    for *values, email in rows:
        for grouping_id in (*range(8), *range(12, 16)):
            group_values = [
                None if grouping_id & bit else value
                for bit, value in zip((8, 4, 2, 1), values)
            ]
            groups[(grouping_id, *group_values)].append(email)
    persons_df = make_dataframe(
        spark, [dict(zip(columns, row)) for row in rows], PERSONS_SCHEMA
    )
    assert collect_sorted_rows(demographic_cube(persons_df, "a")) == sort_rows(
        (*group_key, len(emails), emails.count("a"), len(set(emails) - {None}))
        for group_key, emails in groups.items()
    )
