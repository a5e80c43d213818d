"""Replay static tables through a streaming job in micro-batches, to test it on historical data."""

from collections.abc import Callable, Sequence
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from veilframe.sources import files
from veilframe.streaming.runtime import Progress, read_parquet_stream
from veilframe.workspace import get_shared_dir


def replay(
    tables: Sequence[DataFrame],
    start_query: Callable[..., StreamingQuery],
    checkpoint_path: str,
    batches_per_start: Sequence[int] = (3,),
) -> None:
    """Split each table into batches and feed them to the query, waiting for each to be processed.

    ``start_query`` is called with one stream per table and ``progress``. The query is started and
    stopped once per entry in ``batches_per_start``. The temporary input files are deleted at the end.
    """
    spark = tables[0].sparkSession
    num_batches = sum(batches_per_start)
    # State isn't reused after a replay, so size its partitions for the current cluster.
    checkpoint = Progress(
        checkpoint_path, "0 seconds", spark.sparkContext.defaultParallelism
    )
    with files.temporary_path(spark, get_shared_dir(spark), "replay") as temp_dir:
        streams = []
        for table_no, df in enumerate(tables):
            batched_df = df.withColumn(
                "batch", monotonically_increasing_id() % num_batches
            )
            batched_df.write.partitionBy("batch").parquet(
                f"{temp_dir}/waiting/{table_no}"
            )
            files.make_folder(spark, f"{temp_dir}/landed/{table_no}")
            streams.append(
                read_parquet_stream(spark, f"{temp_dir}/landed/{table_no}", df.schema)
            )

        batch_numbers = iter(range(num_batches))
        for batch_count in batches_per_start:
            query = start_query(*streams, progress=checkpoint)
            try:
                for batch_no in islice(batch_numbers, batch_count):
                    for table_no in range(len(tables)):
                        staged_dir = f"{temp_dir}/waiting/{table_no}/batch={batch_no}"
                        if files.exists(spark, staged_dir):
                            files.move(
                                spark,
                                staged_dir,
                                f"{temp_dir}/landed/{table_no}/{batch_no}",
                            )
                    query.processAllAvailable()
            finally:
                query.stop()
