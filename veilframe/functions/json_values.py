"""Typed access to untyped JSON that distinguishes missing keys from nulls and numbers from strings."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    is_variant_null,
    isnull,
    lit,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from veilframe.functions.json_limits import normalize_json_column


@dataclass(frozen=True, eq=False)
class VariantPath:
    """A JSON path into a variant column. Indexing is lazy: nothing is copied until a value is read."""

    document: Column
    path: str = "$"

    def __getitem__(self, key: str) -> VariantPath:
        return VariantPath(self.document, f'{self.path}["{key}"]')

    def variant(self) -> Column:
        """Return the value as a variant, or SQL null if the path is missing. JSON null is preserved."""
        return self.document if self.path == "$" else self._as("variant")

    def exists(self) -> Column:
        return self.variant().isNotNull()

    def has_value(self) -> Column:
        """Check whether the path exists and its value is not JSON null."""
        return self.exists() & ~is_variant_null(self.variant())

    def is_object(self) -> Column:
        return self._as("struct<>").isNotNull()

    def is_number(self) -> Column:
        return substring_index(self._spark_type(), "(", 1).isin(
            "DECIMAL", "BIGINT", "DOUBLE"
        )

    def type_name(self) -> Column:
        """Return the JSON type name, or null if the path is missing."""
        return (
            when(self.is_object(), "object")
            .when(self.length().isNotNull(), "array")
            .when(self._spark_type() == "STRING", "string")
            .when(self.is_number(), "number")
            .when(self.has_value(), "boolean")
            .when(self.exists(), "null")
        )

    def text(self) -> Column:
        """Return strings unchanged, nulls as null and any other value serialized as JSON."""
        return self._as("string")

    def string(self) -> Column:
        """Return the value if it is a string, otherwise null."""
        # Strings are the only JSON values that can be cast to binary.
        return self._as("binary").cast("string")

    def number(self) -> Column:
        """Return the value as a double if it is a number, otherwise null."""
        return when(self.is_number(), self._as("double"))

    def integer(self) -> Column:
        """Return the value if it is an integer that fits in 64 bits, otherwise null."""
        return when(self._spark_type() == "BIGINT", self._as("bigint"))

    def length(self) -> Column:
        """Return the number of elements if the value is an array, otherwise null."""
        return array_size(self._as("array<struct<>>"))

    def elements(self) -> Column:
        """Return an array of variants if the value is an array, otherwise null."""
        return self._as("array<variant>")

    def members(self) -> Column:
        """Return a map from key to variant if the value is an object, otherwise null."""
        return self._as("map<string,variant>")

    def pick(self, keys: Iterable[str]) -> Column:
        """Extract ``keys`` into a struct of variants in a single pass. Null for non-objects."""
        return self._as(f"struct<{', '.join(f'`{key}`: variant' for key in keys)}>")

    def _as(self, spark_type: str) -> Column:
        return try_variant_get(self.document, self.path, spark_type)

    def _spark_type(self) -> Column:
        return schema_of_variant(self.variant())


def parse_strict_json(df: DataFrame, text: Column) -> tuple[DataFrame, VariantPath]:
    """Parse a JSON column once per row and return the DataFrame and the path to the parsed value.

    The path exists only if the entire string is one strictly valid JSON value. Duplicate keys keep
    their last value. Only strings that Spark rejects fall back to Python, where
    ``normalize_json_column`` separates invalid JSON from valid JSON that Spark doesn't support.
    """
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the text in
    # an array with its checksum, which is the second element only if the text is exactly one value.
    checksum = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    parsed_df = with_column_evaluated_once(df, "_json", try_parse_json(wrapped))
    is_single_value = try_variant_get("_json", "$[1]", "bigint") == checksum
    # Isolate rejected strings before the Python UDF to keep accepted ones out of its row buffer.
    with_rejected_df = with_column_evaluated_once(
        parsed_df.withColumn("_whole", when(is_single_value, col("_json"))),
        "_refused",
        when(isnull("_json"), text),
    )
    fallback = concat(lit("["), normalize_json_column(col("_refused")), lit("]"))
    result_df = with_column_evaluated_once(
        with_rejected_df, "_json", coalesce("_whole", try_parse_json(fallback))
    )
    return result_df.drop("_whole", "_refused"), VariantPath(col("_json"), "$[0]")


def with_column_evaluated_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add or replace an expensive column, ensuring it is evaluated only once per row.

    Spark pushes filters below projections and inlines the column's expression at every reference,
    but it can't push them below a generator. A generator also starts a new method in the generated
    code, which keeps long pipelines within the JVM's method size limit for compilation.
    """
    return df.withColumn(col_name, expr).withColumn(col_name, explode(array(col_name)))
