"""Classify columns by sensitivity. The flag and description are stored in column metadata."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct
from pyspark.sql.types import StructType

# Replacement value for masked columns.
MASK = "****"


def masked_columns(schema: StructType) -> list[str]:
    """Return the columns flagged as masked, in schema order."""
    return [
        column.name for column in schema if column.metadata.get("is_masked") is True
    ]


def unmasked_columns(schema: StructType) -> list[str]:
    """Return the columns flagged as unmasked, in order. Unflagged columns are in neither group."""
    return [
        column.name for column in schema if column.metadata.get("is_masked") is False
    ]


def declare_columns(df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Select the field catalog's columns in catalog order, with its flags and notes as metadata."""
    # Field names are unique in the catalog, so this collects at most one entry per column.
    entries = catalog_df.filter(col("field_name").isin(df.columns)).collect()
    return df.select(
        [
            col(f"`{entry.field_name}`").alias(
                entry.field_name,
                metadata={"comment": entry.field_note, "is_masked": entry.is_masked},
            )
            for entry in sorted(
                entries, key=lambda entry: (entry.field_no, entry.field_name)
            )
        ]
    )


def split_columns_by_sensitivity(df: DataFrame) -> dict[str, DataFrame]:
    """Split the columns into ``masked`` and ``unmasked`` DataFrames, each containing every row."""
    groups = {
        "masked": masked_columns(df.schema),
        "unmasked": unmasked_columns(df.schema),
    }
    return {
        group: df.select([f"`{name}`" for name in names])
        for group, names in groups.items()
    }


def write_by_sensitivity(df: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write each sensitivity group to its own new subdirectory to allow separate access control.

    Returns both groups as read back from storage. A group with no columns is returned unwritten.
    """
    groups = split_columns_by_sensitivity(df)
    for group, group_df in groups.items():
        if group_df.columns:
            group_df.write.parquet(f"{output_dir}/{group}")
            groups[group] = df.sparkSession.read.parquet(f"{output_dir}/{group}")
    return groups


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's ``position``, non-null count and count of unmasked non-null values."""
    profiles = [
        struct(
            lit(name),
            lit(position),
            count(f"`{name}`"),
            count_if(col(f"`{name}`").cast("string") != MASK),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    profiles_type = "array<struct<field_name:string,position:int,filled_rows:bigint,clear_rows:bigint>>"
    return df.agg(array(*profiles).cast(profiles_type).alias("columns")).select(
        inline("columns")
    )
