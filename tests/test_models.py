import json
import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from tests import plain
from tests.samples import make_dataframe, make_raw_record, make_stored_person
from tests.support import assert_same_rows, collect_sorted_rows
from veilframe.dataset import AS_OF, PROVIDER, read_table, table_path
from veilframe.models import queries
from veilframe.models.field_kinds import classify_fields
from veilframe.models.provider_use import inference_risk, utility_loss
from veilframe.models.segments import cluster_locations
from veilframe.schemas import PERSONS_SCHEMA, RAW_RECORDS_SCHEMA


def table_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def mean_log_loss(predictions):
    """Return the mean log loss of (predicted probability, true label) pairs."""
    return np.mean([-math.log(p if label else 1 - p) for p, label in predictions])


def to_unit_vectors(points):
    lat, lon = np.radians(np.array(points, float)).T
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1
    )


def test_provider_inference_outperforms_smoothed_baseline_on_holdout(spark, sample_dir):
    def load_labelled_rows(table_name):
        rows = table_rows(sample_dir, table_name)
        return [
            ((r["country"], r["gender"], r["birthday"]), r["email"] == PROVIDER)
            for r in rows
        ]

    training = load_labelled_rows("stored_persons")
    holdout = load_labelled_rows("incoming_persons")
    totals = Counter(key for key, _ in training)
    positives = Counter(k for k, label in training if label)
    base_rate = positives.total() / totals.total()
    baseline_loss = mean_log_loss(
        ((positives[k] + 20 * base_rate) / (totals[k] + 20), y) for k, y in holdout
    )

    result = collect_sorted_rows(queries.provider_inference_risk(spark, sample_dir))
    assert {row[:3]: row[3] for row in result} == Counter(key for key, _ in holdout)
    assert sum(row[4] for row in result) == sum(label for _, label in holdout)
    predicted = {row[:3]: row[5] for row in result}
    assert (
        mean_log_loss((predicted[key], label) for key, label in holdout) < baseline_loss
    )


def test_provider_inference_learns_interactions_and_handles_unseen_categories(spark):
    training = [
        make_stored_person(
            country=country,
            gender=gender,
            email=PROVIDER if country == gender else None,
        )
        for country in ("a", None)
        for gender in ("a", None)
    ]
    scoring_df = make_dataframe(
        spark,
        [*training, make_stored_person(country="new", birthday=None)],
        PERSONS_SCHEMA,
    )
    result = collect_sorted_rows(
        inference_risk(
            make_dataframe(spark, training * 200, PERSONS_SCHEMA), scoring_df, PROVIDER
        )
    )
    assert [round(row[-1], 1) for row in result] == [1.0, 0.0, 0.0, 1.0, 0.5]
    assert all(0 < row[-1] < 1 for row in result)


def test_utility_models_match_age_band_baseline_without_label_leakage(
    spark, sample_dir
):
    records = {
        r["record_id"]: r for r in table_rows(sample_dir, "raw_persons") if r["address"]
    }
    labels = {
        key: plain.provider(record["email"]) == PROVIDER
        for key, record in records.items()
    }
    age_bands = {
        key: plain.age_band(record["birthday"], AS_OF)
        for key, record in records.items()
    }
    holdout_ids = {
        key
        for key, record in records.items()
        if record["landed_at"] >= queries.HOLDOUT_START
    }
    totals = Counter(age_bands[key] for key in records.keys() - holdout_ids)
    positives = Counter(
        age_bands[key] for key in records.keys() - holdout_ids if labels[key]
    )
    baseline_loss = mean_log_loss(
        ((positives[age_bands[k]] + 1) / (totals[age_bands[k]] + 2), labels[k])
        for k in holdout_ids
    )

    raw_df = read_table(spark, sample_dir, "raw_persons")
    result = utility_loss(raw_df, PROVIDER, AS_OF, queries.HOLDOUT_START)
    scores = collect_sorted_rows(result.scores)
    assert [row[:2] for row in scores] == [
        (key, labels[key]) for key in sorted(holdout_ids)
    ]
    assert result.raw_loss == pytest.approx(
        mean_log_loss((row[2], row[1]) for row in scores)
    )
    assert result.banded_loss == pytest.approx(
        mean_log_loss((row[3], row[1]) for row in scores)
    )
    assert max(result.raw_loss, result.banded_loss) < baseline_loss + 0.01
    assert abs(result.difference) < 0.01

    training_only_email = when(col("landed_at") < queries.HOLDOUT_START, col("email"))
    masked_result = utility_loss(
        raw_df.withColumn("email", training_only_email),
        PROVIDER,
        AS_OF,
        queries.HOLDOUT_START,
    )
    assert_same_rows(
        collect_sorted_rows(masked_result.scores),
        [(key, False, *predictions) for key, _, *predictions in scores],
    )


def test_banding_increases_loss_when_exact_age_is_predictive(spark):
    def make_record(record_id, **overrides):
        age = 30 + record_id % 20
        email = f"a@{PROVIDER}" if 35 <= age < 45 else None
        return (
            make_raw_record(record_id, email=email, birthday=f"{2025 - age}-01-01")
            | overrides
        )

    holdout_fields = {"landed_at": queries.HOLDOUT_START}
    edge_cases = [
        make_record(-1, birthday=None, gender="unseen", **holdout_fields),
        make_record(-2, address=None, **holdout_fields),
    ]
    holdout = [
        make_record(record_id, **holdout_fields) for record_id in range(2000, 2200)
    ] + edge_cases * 2
    raw_df = make_dataframe(
        spark, [*map(make_record, range(2000)), *holdout], RAW_RECORDS_SCHEMA
    )
    result = utility_loss(raw_df, PROVIDER, AS_OF, queries.HOLDOUT_START)
    assert result.raw_loss < 0.05
    assert result.banded_loss == pytest.approx(math.log(2), abs=0.01)
    scores = collect_sorted_rows(result.scores)
    assert [row[0] for row in scores] == [-1, *range(2000, 2200)]
    assert all(0 < score < 1 for row in scores for score in row[2:])


def test_classify_fields_trains_on_few_examples_and_breaks_ties_by_first_kind(spark):
    raw_df = make_dataframe(
        spark,
        [make_raw_record(1), make_raw_record(2, address=None, email="")],
        RAW_RECORDS_SCHEMA,
    )
    payloads = [
        {
            "mixed": "https://b.test",
            "name": "Żółkiewska",
            "link": "http://a.test/" + "x" * 9999,
        },
        {"mixed": "2001-12-31", "name": "Ünal"},
    ]
    payloads_df = make_dataframe(
        spark, zip(map(json.dumps, payloads)), "payload string"
    )
    assert collect_sorted_rows(classify_fields(raw_df, payloads_df)) == [
        ("", "link", 1, "website", 1.0),
        ("", "mixed", 2, "birthday", 0.5),
        ("", "name", 2, "lastname", 1.0),
    ]


def test_classify_fields_uses_values_not_field_names(spark, sample_dir):
    persons = [
        plain.parse_json_or_missing(row["payload"])
        for row in table_rows(sample_dir, "json_persons")
    ]
    kinds = ["birthday", "email", "lastname", "phone", "street", "website"]
    # Rotate the field names so that no name matches the kind of value it holds.
    kind_by_field = dict(zip(kinds[1:] + kinds[:1], kinds))
    payloads = [
        {
            "address": {
                key: (person["address"] | person).get(kind)
                for key, kind in kind_by_field.items()
            }
        }
        for person in persons
        if isinstance(person, dict) and isinstance(person.get("address"), dict)
    ]
    edge_cases = [None, "[]", '{"empty": "", "number": 5, "nested": {"a": "b"}}']
    payloads_df = make_dataframe(
        spark, zip([*map(json.dumps, payloads), *edge_cases]), "payload string"
    )
    result = classify_fields(
        read_table(spark, sample_dir, "raw_persons"), payloads_df
    ).collect()
    assert {row.field_name: row.kind for row in result} == kind_by_field
    for row in result:
        values = [payload["address"][row.field_name] for payload in payloads]
        assert row.value_count == sum(
            isinstance(value, str) and value != "" for value in values
        )
        assert row.parent == "address" and row.kind_share > 0.95


def assert_clusters_converged(clusters_df, persons, n_clusters):
    geolocated = [
        person
        for person in persons
        if None not in (person["latitude"], person["longitude"])
        and abs(person["latitude"]) <= 90
        and abs(person["longitude"]) <= 180
    ]
    clusters = collect_sorted_rows(clusters_df)
    assert [row[0] for row in clusters] == list(range(1, n_clusters + 1))
    assert [row[1:3] for row in clusters] == sorted(row[1:3] for row in clusters)

    points = to_unit_vectors(
        [(person["latitude"], person["longitude"]) for person in geolocated]
    )
    squared_distances = (
        (points[:, None] - to_unit_vectors([row[1:3] for row in clusters])) ** 2
    ).sum(axis=2)
    assignments = squared_distances.argmin(axis=1)
    uses_provider = [person["email"] == PROVIDER for person in geolocated]
    assert [row[3] for row in clusters] == np.bincount(assignments).tolist()
    assert [row[4] for row in clusters] == np.bincount(
        assignments, uses_provider
    ).tolist()

    centroids = np.array(
        [points[assignments == cluster].sum(axis=0) for cluster in range(n_clusters)]
    )
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    assert (
        (points - centroids[assignments]) ** 2
    ).sum() >= 0.998 * squared_distances.min(axis=1).sum() - 1e-20


@pytest.mark.parametrize("data", ["sample_dir", "rough_dir"])
def test_location_clusters_converge(spark, request, data):
    data_dir = request.getfixturevalue(data)
    persons = table_rows(data_dir, "stored_persons")
    assert_clusters_converged(queries.location_clusters(spark, data_dir), persons, 20)


def test_cluster_locations_returns_k_clusters_for_closely_spaced_points(spark):
    rng = Random(0)
    persons = [make_stored_person(latitude=rng.gauss(51.5, 0.001)) for _ in range(200)]
    persons_df = make_dataframe(spark, persons, PERSONS_SCHEMA)
    assert_clusters_converged(
        cluster_locations(persons_df, PROVIDER, k=4), persons_df.collect(), 4
    )


def test_cluster_locations_merges_equivalent_points_at_antimeridian_and_pole(spark):
    coordinates = [(0.0, 180.0), (0.0, -180.0), (90.0, 0.0), (90.0, 77.0), (5.0, 5.0)]
    persons = [
        make_stored_person(latitude=lat, longitude=lon) for lat, lon in coordinates
    ] * 3
    assert_clusters_converged(
        cluster_locations(make_dataframe(spark, persons, PERSONS_SCHEMA), PROVIDER),
        persons,
        3,
    )


def test_cluster_locations_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    persons = [
        make_stored_person(latitude=n % 7 / 10, longitude=n % 11 / 20)
        for n in range(200)
    ]
    persons_df = make_dataframe(spark, persons, PERSONS_SCHEMA).mapInArrow(
        count_rows, PERSONS_SCHEMA
    )
    assert (
        sum(
            row.user_count
            for row in cluster_locations(persons_df, "b.test", 5).collect()
        )
        == 200
    )
    assert rows_read.value == 200
