"""Named queries that train and apply models on a data folder."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from veilframe.dataset import AS_OF, PROVIDER, read_table
from veilframe.models import field_kinds, provider_use, segments

HOLDOUT_START = dt.datetime(2025, 5, 22, tzinfo=dt.timezone.utc)


def provider_inference_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict provider use in the export from other sites using country, gender and age band."""
    stored_df = read_table(spark, data_dir, "stored_persons")
    incoming_df = read_table(spark, data_dir, "incoming_persons")
    return provider_use.inference_risk(stored_df, incoming_df, PROVIDER)


def utility_loss_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last week's records for provider use with the exact-age and age-band models."""
    raw_df = read_table(spark, data_dir, "raw_persons")
    return provider_use.utility_loss(raw_df, PROVIDER, AS_OF, HOLDOUT_START).scores


def unknown_field_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the kind of personal data in each JSON field, including previously unseen fields."""
    raw_df = read_table(spark, data_dir, "raw_persons")
    return field_kinds.classify_fields(
        raw_df, read_table(spark, data_dir, "json_persons")
    )


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored users into 20 geographic segments and report provider use in each."""
    return segments.cluster_locations(
        read_table(spark, data_dir, "stored_persons"), PROVIDER
    )
