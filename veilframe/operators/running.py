"""Running totals over a whole table, without sorting it in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from veilframe.workspace import materialize


def running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value_col``. ``order_by`` must uniquely identify each row.

    Rows are range-partitioned into roughly equal sizes. Each partition computes its own running
    total and adds the total of the preceding partitions as an offset.
    """
    # Range boundaries are sampled, so materialize the rows to keep the partitioning stable.
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: small enough for a single window and for broadcast.
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.sum(value_col).alias("_sum"))
        .select(
            "_range",
            coalesce(F.sum("_sum").over(offset_window), lit(0)).alias("_offset"),
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(broadcast(offsets), "_range").select(
        *df.columns,
        (col("_offset") + F.sum(value_col).over(running_window)).alias(output_col)
    )
