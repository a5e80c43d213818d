"""Predict a binary label from a few attributes.

Training uses only aggregated *cells*: one row per combination of attributes, with its ``trials``
and ``successes`` counts. Cost scales with the number of combinations, not the number of people.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct, FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    posexplode,
    struct,
    to_json,
    unwrap_udt,
    zeroifnull,
)

from veilframe.operators.joins import null_safe_join
from veilframe.workspace import materialize

# Feature hashing needs no vocabulary and gives unseen values a neutral weight.
_NUM_HASH_FEATURES = 2**14

# Expected magnitude of each coefficient, in log odds.
_EFFECT_SCALE = 0.35

# Candidate pseudo-counts for weighting the regression prior against a cell's observations.
_PRIOR_STRENGTHS = (1, 3, 10, 20, 50, 150, 500, 5000)

_CELLS_PER_TASK = 100_000
_MIN_PROBABILITY = 1e-9


@dataclass(frozen=True)
class RateModel:
    """Observed per-cell rates, smoothed towards a logistic regression prior of tuned strength."""

    keys: Sequence[str]
    features: Mapping[str, Column]
    regression: LogisticRegressionModel | None
    cells: DataFrame
    prior_strength: float

    def predict(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add a probability, strictly between 0 and 1, to rows that have distinct ``keys``."""
        observed = self.cells.select(
            *self.keys,
            col("trials").alias("_trials"),
            col("successes").alias("_successes"),
        )
        smoothed = _smoothed_rate(
            zeroifnull("_successes"), zeroifnull("_trials"), self.prior_strength
        )
        with_prior = _with_prior(df, self.features, self.regression)
        return null_safe_join(with_prior, observed, self.keys, "left").select(
            *df.columns, smoothed.alias(output_col)
        )


def count_cells(df: DataFrame, keys: Sequence[str], label: Column) -> DataFrame:
    """Count trials and successes per key combination. A null label counts as false."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("trials"), count_if(label).alias("successes")
    )


def categorical_feature(column: Column | str) -> Column:
    """Encode a column as a categorical feature, with null as its own category."""
    return to_json(struct(column))


def fit_rate_model(
    cells: DataFrame, keys: Sequence[str], features: Mapping[str, Column]
) -> RateModel:
    """Fit a model on cells. ``features`` are numeric or categorical expressions over the keys."""
    cells = materialize(cells)
    cell_count, trials = cells.agg(F.count("*"), F.sum("trials")).first()
    if not cell_count:
        return RateModel(keys, features, None, cells, _PRIOR_STRENGTHS[0])

    # Fixed partitioning and sort order make the fit deterministic regardless of the upstream plan.
    num_partitions = math.ceil(cell_count / _CELLS_PER_TASK)
    sorted_cells = cells.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    # One pseudo-success and one pseudo-failure, spread over all cells, keep coefficients finite.
    label_counts = (col("trials") - col("successes"), col("successes"))
    weights = array(*(count + 1 / cell_count for count in label_counts))
    training_df = sorted_cells.select(
        *keys, posexplode(weights).alias("label", "weight")
    )
    regression = LogisticRegression(
        featuresCol="_features",
        weightCol="weight",
        regParam=1 / (_EFFECT_SCALE**2 * trials),
        standardization=False,
        tol=1e-4,
    ).fit(_with_features(training_df, features))
    strength = _best_prior_strength(_with_prior(cells, features, regression))
    return RateModel(keys, features, regression, cells, strength)


def log_loss(probability: Column, successes: Column, trials: Column) -> Column:
    """Return an aggregate expression for the mean log loss per trial, using the natural log."""
    log_likelihood = successes * log(probability) + (trials - successes) * log1p(
        -probability
    )
    return -F.sum(log_likelihood) / F.sum(trials)


def _with_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    feature_cols = {f"_feature_{name}": expr for name, expr in features.items()}
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="_features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    return hasher.transform(df.withColumns(feature_cols))


def _with_prior(
    df: DataFrame,
    features: Mapping[str, Column],
    regression: LogisticRegressionModel | None,
) -> DataFrame:
    if regression is None:
        return df.withColumn("_prior", lit(0.5))
    # Send only the coefficients to the executors. The model's transform would capture its training
    # summary and the session, which Spark 4.1 can't serialize once it has observed metrics.
    scaler = ElementwiseProduct(
        scalingVec=regression.coefficients.toArray(),
        inputCol="_features",
        outputCol="_effects",
    )
    effects = unwrap_udt("_effects")["values"]
    log_odds = aggregate(effects, lit(regression.intercept), lambda acc, x: acc + x)
    scaled = scaler.transform(_with_features(df, features))
    return scaled.select(*df.columns, (1 / (1 + exp(-log_odds))).alias("_prior"))


def _smoothed_rate(
    successes: Column, trials: Column, strength: Column | float
) -> Column:
    rate = (successes + strength * col("_prior")) / (trials + strength)
    return greatest(lit(_MIN_PROBABILITY), least(rate, lit(1 - _MIN_PROBABILITY)))


def _best_prior_strength(cells: DataFrame) -> float:
    """Return the prior strength that maximizes the within-cell leave-one-out log likelihood."""
    successes = col("successes")
    trials = col("trials")
    strength = col("_strength")
    success_term = successes * log(_smoothed_rate(successes - 1, trials - 1, strength))
    failure_term = (trials - successes) * log1p(
        -_smoothed_rate(successes, trials - 1, strength)
    )
    # Round to ignore floating-point noise; ties go to the stronger prior.
    likelihoods = (
        cells.withColumn("_strength", explode(lit(list(_PRIOR_STRENGTHS))))
        .groupBy(strength)
        .agg(F.round(F.sum(success_term + failure_term), 6))
    )
    return max(
        (likelihood, strength) for strength, likelihood in likelihoods.collect()
    )[1]
