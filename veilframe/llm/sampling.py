"""Bounded, deterministic sampling for classifier training, and fold assignment for evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit, map_from_arrays, pmod, try_element_at


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. False if null."""
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return assigned_fold.eqNullSafe(fold)


def balanced_sample(
    df: DataFrame, label_col: str, row_hash: Column, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` rows, roughly balanced across the classes that have enough rows.

    Sampling is based on ``row_hash``, so the result doesn't depend on partitioning. Rows are
    downsampled map-side, so task output doesn't grow with the table size.
    """
    class_counts = df.filter(col(label_col).isNotNull()).groupBy(label_col).count()
    class_counts = class_counts.limit(max_rows + 1).collect()
    if len(class_counts) > max_rows:
        raise ValueError(
            f"{label_col} has more values than a sample of {max_rows} rows can show"
        )
    if not class_counts:
        return df.limit(0)
    sampling_rates = map_from_arrays(
        lit([label for label, _ in class_counts]),
        lit([max_rows / len(class_counts) / count for _, count in class_counts]),
    )
    # Uniform on [0, 1) for sampled rows, regardless of their class's sampling rate.
    sample_key = (
        pmod(row_hash, lit(1 << 52))
        / (1 << 52)
        / try_element_at(sampling_rates, col(label_col))
    )
    return df.filter(sample_key < 1).orderBy(sample_key, label_col).limit(max_rows)
