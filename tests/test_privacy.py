import math
import statistics
from collections import Counter, defaultdict
from itertools import product
from random import Random

import pytest

from tests.samples import make_dataframe, make_stored_person
from tests.support import assert_same_rows, sort_rows, collect_sorted_rows
from veilframe.anonymize.screening import COORDINATE_FIELDS
from veilframe.dataset import PROVIDER, read_table
from veilframe.operators.joins import MAX_HOT_KEYS, ROWS_PER_SALT
from veilframe.privacy import releases
from veilframe.privacy.anonymity import (
    INCREMENTAL_ATTRIBUTES,
    k_anonymity_profile,
    provider_disclosure,
)
from veilframe.privacy.attacks import TILE_ROWS, jitter_reversal_risk
from veilframe.privacy.locations import cloak_locations, find_isolated_locations
from veilframe.privacy.median_split import MAX_TASK_RECORDS, median_split_groups
from veilframe.schemas import DIRECTORY_SCHEMA, PERSONS_SCHEMA

LOCATIONS_SCHEMA = "record_id bigint, country string, latitude double, longitude double"


def places(spark, points):
    return make_dataframe(
        spark,
        [(record_id, None, *point) for record_id, point in enumerate(points)],
        LOCATIONS_SCHEMA,
    )


def great_circle_km(point_a, point_b):
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, point_a), map(
        math.radians, point_b
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term)))
    )


def reference_median_split(records, path=""):
    for axis_offset in range(3):
        axis = (len(path) + axis_offset) % 3
        median = statistics.median_low(record[axis] for record in records)
        lower = [record for record in records if record[axis] <= median]
        upper = [record for record in records if record[axis] > median]
        if min(len(lower), len(upper)) >= 10:
            return reference_median_split(lower, path + "0") + reference_median_split(
                upper, path + "1"
            )
    bounds = [agg_func(values) for values in zip(*records) for agg_func in (min, max)]
    return [(path, len(records), *bounds)] if len(records) >= 10 else []


def reference_profile(rows, attribute_sets):
    keys, profile = [], []
    for name, columns in attribute_sets.items():
        keys += columns
        sizes = list(Counter(tuple(row[key] for key in keys) for row in rows).values())
        size_range = min(sizes, default=None), max(sizes, default=None)
        profile.append(
            (
                name,
                len(sizes),
                *size_range,
                sizes.count(1),
                sum(n for n in sizes if n < 5),
            )
        )
    return sort_rows(profile)


@pytest.mark.parametrize(
    "attribute_sets",
    [
        INCREMENTAL_ATTRIBUTES,
        {"north": ["latitude"], "town": ["city", "longitude"], "land": ["country"]},
        {"spot": ["latitude", "longitude"]},
    ],
)
def test_k_anonymity_profile_avoids_group_key_collisions(spark, attribute_sets):
    # Synthetic strings that could collide after concatenation or escaping.
    strings = [
        None,
        "",
        "|",
        "a|",
        "|a",
        "a",
        "A",
        "a ",
        "%",
        "%25",
        "%7C",
        "\u00e9",
        "e\u0301",
    ]
    rng = Random(0)
    coordinates = [None, 0.0, -0.0, math.nan, 1.5]
    rows = [
        make_stored_person(
            **{column_a: value_a, column_b: value_b},
            latitude=rng.choice(coordinates),
            longitude=rng.choice(coordinates),
        )
        for column_a, column_b in [
            ("country", "gender"),
            ("birthday", "city"),
            ("city", "email"),
        ]
        for value_a, value_b in product(strings, repeat=2)
    ]
    for input_rows in (rows + rows[::3] * 4, []):
        profile_df = k_anonymity_profile(
            make_dataframe(spark, input_rows, PERSONS_SCHEMA), attribute_sets
        )
        assert collect_sorted_rows(profile_df) == reference_profile(
            input_rows, attribute_sets
        )


def test_provider_disclosure_handles_nulls_duplicates_and_long_tail(spark):
    rng = Random(0)
    columns = ("country", "city", "gender", "birthday", "email")
    rows = [rng.choices([None, "", "a"], k=5) for _ in range(200)] * 2
    rows += [[None] * 4 + [f"{i}.test"] for i in range(MAX_HOT_KEYS + ROWS_PER_SALT)]
    global_counts = Counter(row[-1] for row in rows)
    groups = defaultdict(Counter)
    expected = []
    for *group_key, email in rows:
        groups[tuple(group_key)][email] += 1
    for group_key, counts in groups.items():
        if (size := counts.total()) >= 5:
            share_diffs = [
                abs(counts[email] / size - n / len(rows))
                for email, n in global_counts.items()
            ]
            expected.append(
                (
                    *group_key,
                    size,
                    len(counts),
                    max(counts.values()) / size,
                    sum(share_diffs) / 2,
                )
            )
    persons_df = make_dataframe(
        spark, [dict(zip(columns, row)) for row in rows], PERSONS_SCHEMA
    )
    assert_same_rows(collect_sorted_rows(provider_disclosure(persons_df)), expected)
    assert (
        collect_sorted_rows(
            provider_disclosure(make_dataframe(spark, [], PERSONS_SCHEMA))
        )
        == []
    )


def test_isolated_locations_match_brute_force(spark):
    rng = Random(0)
    points = [
        *((rng.uniform(89.5, 90), rng.uniform(-180, 180)) for _ in range(100)),
        *((rng.random(), rng.uniform(-0.5, 0.5) % 360 - 180) for _ in range(150)),
        *((rng.gauss(45, 0.3), rng.gauss(45, 0.4)) for _ in range(250)),
        *[(-30.0, 20.0)] * 200,
        *[(-30.0899, 20.0), (-29.91, 20.0), (-90.0, 10.0), (-90.0, -170.0)],
        *[(10.0, 10.0)] * 4,
    ]
    neighbour_counts = [
        sum(great_circle_km(point, other) <= 10 for other in points) - 1
        for point in points
    ]
    expected = [
        (record_id, None, count)
        for record_id, count in enumerate(neighbour_counts)
        if count < 4
    ]
    assert 100 < len(expected) < 400
    assert (
        collect_sorted_rows(find_isolated_locations(places(spark, points))) == expected
    )


def test_cloaking_counts_only_unassigned_records(spark):
    points = [(90.0, 180.0)] * 10 + [(89.9, 179.9)] * 9 + [(1.0, 1.0), (-1.0, -1.0)]
    cell_counts = Counter(
        row[1:] for row in collect_sorted_rows(cloak_locations(places(spark, points)))
    )
    assert cell_counts == {
        (14, 16383, 16383, 10): 10,
        (1, 1, 1, 10): 10,
        (None,) * 4: 1,
    }


@pytest.mark.parametrize("tile_rows", [50, TILE_ROWS])
def test_jitter_reversal_matches_brute_force_on_dense_points(spark, tile_rows):
    rng = Random(0)

    def make_dense_points(size):
        return [
            {axis: rng.gauss(0, 3e-5) for axis in COORDINATE_FIELDS}
            for _ in range(size)
        ]

    def is_jitter_match(original, jittered):
        offset = hash(original) % 10 * 10 / 111.139
        return (
            min(
                abs(jittered - (original - offset)), abs(jittered - (original + offset))
            )
            <= 0.00001
        )

    entries = [
        point
        for point in make_dense_points(20_000)
        if hash(point["latitude"]) % 10 == 0
    ]
    directory_df = make_dataframe(
        spark, [{"entry_id": n, **e} for n, e in enumerate(entries)], DIRECTORY_SCHEMA
    )
    people = [
        make_stored_person(**point, email=f"{n}.test")
        for n, point in enumerate(make_dense_points(400))
    ]
    persons_df = make_dataframe(spark, people + people[:200], PERSONS_SCHEMA)
    stored_rows = persons_df.select("latitude", "longitude", "email").collect()
    expected = []
    for entry_id, entry in enumerate(entries):
        emails = [
            row.email
            for row in stored_rows
            if all(map(is_jitter_match, entry.values(), row))
        ]
        expected.append(
            (entry_id, len(emails), emails[0] if len(emails) == 1 else None)
        )
    assert sum(count > 0 for _, count, _ in expected) > 100
    risk_df = jitter_reversal_risk(directory_df, persons_df, tile_rows=tile_rows).drop(
        "age_group"
    )
    assert collect_sorted_rows(risk_df) == expected


@pytest.mark.parametrize("max_task_records", [100, MAX_TASK_RECORDS])
def test_distributed_and_single_task_median_splits_match_reference(
    spark, max_task_records
):
    rng = Random(0)
    records_by_country = {
        None: [(rng.randrange(90), rng.random(), rng.random()) for _ in range(500)],
        "Same age": [(40, float(rng.random() < 0.7), rng.random()) for _ in range(300)],
        "All alike": [(40, 1.0, 2.0)] * 150 + [(41, 2.0, 3.0)] * 9,
        "Small": [(age, 0.0, 0.0) for age in range(25)],
        "Too small": [(age, 0.0, 0.0) for age in range(9)],
    }
    rows = [
        (country, *record)
        for country, records in records_by_country.items()
        for record in records
    ]
    records_df = make_dataframe(
        spark, rows, "country string, age int, latitude double, longitude double"
    )
    expected = [
        (c, *group)
        for c in records_by_country
        for group in reference_median_split(records_by_country[c])
    ]
    assert_same_rows(
        collect_sorted_rows(median_split_groups(records_df, 10, max_task_records)),
        expected,
    )


def test_released_rows_match_released_groups(spark, rough_dir):
    persons_df = read_table(spark, rough_dir, "stored_persons")
    released_df, groups_df = releases.suppress_small_groups(persons_df)
    assert released_df.columns == [*groups_df.columns[:-1], "email_provider"]
    sizes = Counter(row[:-1] for row in collect_sorted_rows(released_df))
    *released_groups, suppressed_summary = collect_sorted_rows(groups_df)
    assert (
        sort_rows((*group_key, size) for group_key, size in sizes.items())
        == released_groups
    )
    assert min(sizes.values()) >= 5
    assert suppressed_summary == (4, *["****"] * 4, persons_df.count() - sizes.total())


def test_undersized_pool_merges_smallest_remaining_provider(spark):
    counts = {
        "A": {"b": 5, None: 5, "c": 1},
        "B": {"b": 6, "c": 3, "d": 2},
        "C": {"b": 4},
    }
    people = [
        make_stored_person(country=country, email=email)
        for country, providers in counts.items()
        for email in Counter(providers).elements()
    ]
    assert collect_sorted_rows(
        releases.pool_small_counts(make_dataframe(spark, people, PERSONS_SCHEMA))
    ) == [
        ("A", False, None, 5),
        ("A", True, None, 6),
        ("B", False, "b", 6),
        ("B", True, None, 5),
    ]


@pytest.mark.parametrize("epsilon", [1.0, 0.25])
def test_noisy_counts_add_zero_mean_laplace_noise(spark, sample_dir, epsilon):
    persons_df, countries_df = (
        read_table(spark, sample_dir, t) for t in ("stored_persons", "countries")
    )
    true_counts = Counter(
        collect_sorted_rows(
            persons_df.filter(persons_df.email == PROVIDER).select(
                "country", "birthday"
            )
        )
    )
    noisy_df = releases.noisy_counts(
        persons_df, countries_df, PROVIDER, "test", epsilon
    )
    errors = [
        (count - true_counts[country, age]) * epsilon
        for country, age, count in collect_sorted_rows(noisy_df)
    ]
    assert len(errors) == countries_df.count() * 14
    assert abs(statistics.mean(errors)) < 0.2
    assert 0.85 < statistics.mean(map(abs, errors)) < 1.15
    assert 0.55 < statistics.median(map(abs, errors)) < 0.85


def test_noisy_counts_exclude_out_of_domain_rows(spark, rough_dir):
    persons_df, countries_df = (
        read_table(spark, rough_dir, t) for t in ("stored_persons", "countries")
    )
    true_counts = Counter(
        collect_sorted_rows(persons_df.select("country", "birthday", "email"))
    )
    noisy_df = releases.noisy_counts(
        persons_df, countries_df, PROVIDER, "test", epsilon=1e6
    )
    for country, age, count in collect_sorted_rows(noisy_df):
        assert round(count) == true_counts[country, age, PROVIDER]


def test_noisy_release_is_idempotent_and_includes_empty_cells(
    spark, empty_dir, tmp_path
):
    persons_df, countries_df = (
        read_table(spark, empty_dir, t) for t in ("stored_persons", "countries")
    )

    def release_counts(name):
        path = str(tmp_path / name)
        return collect_sorted_rows(
            releases.release_noisy_counts(persons_df, countries_df, PROVIDER, path)
        )

    first_release = release_counts("a")
    assert len(first_release) == 3 * 14
    assert first_release == release_counts("a") != release_counts("b")
