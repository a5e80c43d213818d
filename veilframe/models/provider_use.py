"""Measure how well a person's email provider can be predicted from their other attributes."""

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from veilframe.functions.bands import AGE_BAND_YEARS, floor_to_multiple
from veilframe.functions.contacts import email_provider
from veilframe.functions.dates import age, age_to_band
from veilframe.models.rates import (
    RateModel,
    categorical_feature,
    count_cells,
    fit_rate_model,
    log_loss,
)
from veilframe.operators.joins import join_summary
from veilframe.records import deduplicate_records, filter_has_address
from veilframe.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UtilityLoss:
    """Per-record holdout scores and log losses for the exact-age and age-band models.

    The losses are None if the holdout set is empty.
    """

    scores: DataFrame
    raw_loss: float | None
    banded_loss: float | None

    @property
    def difference(self) -> float | None:
        """The increase in log loss from age banding; positive if exact ages predict better."""
        return None if self.raw_loss is None else self.banded_loss - self.raw_loss


def inference_risk(
    train_df: DataFrame, target_df: DataFrame, provider: str
) -> DataFrame:
    """Train on one persons table and predict provider use for each group in another.

    Probabilities far from the base rate mean that suppressing the column wouldn't protect it.
    """
    keys = ["country", "gender", "birthday"]
    uses_provider = col("email") == provider
    features = {key: categorical_feature(key) for key in keys}
    model = fit_rate_model(count_cells(train_df, keys, uses_provider), keys, features)
    return model.predict(
        count_cells(target_df, keys, uses_provider)
    ).withColumnsRenamed(
        {"birthday": "age_group", "trials": "user_count", "successes": "provider_users"}
    )


def utility_loss(
    raw_df: DataFrame, provider: str, as_of: dt.date, holdout_start: dt.datetime
) -> UtilityLoss:
    """Train one model on exact ages and one on age bands, then score a time-based holdout set."""
    keys = ["gender", "country", "age"]
    records = deduplicate_records(
        filter_has_address(raw_df),
        "gender",
        "address.country",
        age(col("birthday"), as_of).alias("age"),
        (email_provider(col("email")) == provider).alias("uses_provider"),
        (col("landed_at") >= holdout_start).alias("held_out"),
    )
    cells = materialize(
        count_cells(records, ["held_out", *keys], col("uses_provider")).withColumn(
            "age_group", age_to_band(col("age"))
        )
    )
    raw_model, banded_model = _fit_age_models(cells.filter(~col("held_out")))
    scored = raw_model.predict(cells.filter("held_out"), "raw_score")
    scored = materialize(banded_model.predict(scored, "banded_score"))
    score_cols = ["raw_score", "banded_score"]
    losses = [
        log_loss(col(name), col("successes"), col("trials")) for name in score_cols
    ]
    scores = join_summary(
        records.filter("held_out"),
        scored.select(*keys, "trials", *score_cols),
        keys,
        "trials",
    )
    result = UtilityLoss(
        scores.select("record_id", "uses_provider", *score_cols),
        *scored.agg(*losses).first()
    )
    log.info(
        "Log loss with exact ages %s, with age bands %s, difference %s",
        result.raw_loss,
        result.banded_loss,
        result.difference,
    )
    return result


def _fit_age_models(cells: DataFrame) -> tuple[RateModel, RateModel]:
    """Fit one model with exact ages and one with age bands only."""
    keys = ["gender", "country", "age_group"]
    features = {key: categorical_feature(key) for key in keys}
    # Detail lost by banding: which half of the band an age is in, and its position within the band.
    exact_age_features = {
        "half_band": categorical_feature(
            floor_to_multiple(col("age"), AGE_BAND_YEARS // 2)
        ),
        "within_band": (pmod("age", lit(AGE_BAND_YEARS)) + 0.5) / AGE_BAND_YEARS - 0.5,
    }
    banded_cells = cells.groupBy(keys).agg(
        *(F.sum(c).alias(c) for c in ("trials", "successes"))
    )
    return (
        fit_rate_model(cells, [*keys, "age"], features | exact_age_features),
        fit_rate_model(banded_cells, keys, features),
    )
