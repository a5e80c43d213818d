"""Classify the kind of personal data in each JSON field using only the format of its values.

Each value is first reduced to its *shape*: "Ada@x.example" becomes "Aa@a.a". Millions of values
share a shape, so the classifier trains on shape counts and never sees actual personal data.
"""

from collections.abc import Mapping

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    count_if,
    desc,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
)

from veilframe.quality.json_audit import explode_members
from veilframe.workspace import materialize

# Maps each kind to the raw column that supplies its training examples.
EXAMPLE_COLUMNS = {
    "birthday": "birthday",
    "email": "email",
    "lastname": "lastname",
    "phone": "phone",
    "street": "address.street",
    "website": "website",
}

_NUM_HASH_FEATURES = 2**12

# Total sample weight per class, regardless of its example count. At this scale, Laplace smoothing
# of 1 per feature leaves some probability mass for unseen shapes.
_WEIGHT_PER_KIND = 1e5


def value_shape(text: Column) -> Column:
    """Replace uppercase runs with A, other letter runs with a, and each digit with 9."""
    uppercase_masked = regexp_replace(text, r"\p{Lu}[\p{Lu}\p{M}]*", "A")
    letters_masked = regexp_replace(uppercase_masked, r"[\p{L}\p{M}&&[^A]]+", "a")
    return regexp_replace(letters_masked, r"\p{Nd}", "9")


def classify_fields(
    raw_df: DataFrame,
    json_lines: DataFrame,
    examples: Mapping[str, str] = EXAMPLE_COLUMNS,
) -> DataFrame:
    """Return the most often predicted ``kind`` and its vote share for each JSON string field."""
    members, value = explode_members(json_lines)
    key = ["parent", "field_name"]
    shapes = _count_shapes(members.withColumn("text", value.string()), *key)
    predictions = _predict_kinds(raw_df, examples, shapes)
    votes = predictions.groupBy(*key, "kind").agg(F.sum("count").alias("votes"))
    # Each window partition has at most one row per kind.
    field_window = Window.partitionBy(key)
    return (
        votes.withColumn("value_count", F.sum("votes").over(field_window))
        .withColumn(
            "place", row_number().over(field_window.orderBy(desc("votes"), "kind"))
        )
        .filter(col("place") == 1)
        .select(
            *key,
            "value_count",
            "kind",
            (col("votes") / col("value_count")).alias("kind_share"),
        )
    )


def _predict_kinds(
    raw_df: DataFrame, examples: Mapping[str, str], shapes: DataFrame
) -> DataFrame:
    """Train naive Bayes on the raw records and add the predicted ``kind`` to each shape."""
    wide_df = raw_df.select(
        [col(column).alias(kind) for kind, column in examples.items()]
    )
    counts = materialize(
        _count_shapes(wide_df.unpivot([], list(examples), "kind", "text"), "kind")
    )
    totals = dict(counts.groupBy("kind").agg(F.sum("count")).collect())
    kinds = sorted(totals)
    if len(kinds) < 2:
        return shapes.withColumn("kind", lit(min(kinds or examples)))

    label = (array_position(lit(kinds), col("kind")) - 1).cast("int")
    class_weights = lit([_WEIGHT_PER_KIND / totals[kind] for kind in kinds])
    train_df = counts.withColumns(
        {"label": label, "weight": col("count") * class_weights[label]}
    )
    model = NaiveBayes(weightCol="weight").fit(_with_features(train_df))
    predicted_kind = lit(kinds)[col("prediction").cast("int")]
    return model.transform(_with_features(shapes)).withColumn("kind", predicted_kind)


def _count_shapes(texts: DataFrame, *keys: str) -> DataFrame:
    # Exclude null and empty texts with count_if: filtering first would compute each shape twice.
    shapes = texts.select(*keys, value_shape(col("text")).alias("shape"))
    counts = shapes.groupBy(*keys, "shape").agg(
        count_if(col("shape") != "").alias("count")
    )
    return counts.filter(col("count") > 0)


def _with_features(shapes: DataFrame) -> DataFrame:
    """Add hashed binary features for each shape's character 1- to 3-grams, with boundary marks."""
    padded = concat(lit("^"), "shape", lit("$"))
    ngrams = [regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))")) for n in (1, 2, 3)]
    hasher = HashingTF(
        inputCol="runs",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    return hasher.transform(shapes.withColumn("runs", concat(*ngrams)))
