"""Enforce k-anonymity on a stream by buffering records until their group has at least k members."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from veilframe.anonymize.policy import PrivacySettings
from veilframe.operators.groups import top_n_per_group
from veilframe.operators.joins import null_safe_join
from veilframe.privacy.anonymity import MIN_GROUP_SIZE, QUASI_IDENTIFIERS
from veilframe.schemas import BIGINT, BOOLEAN, STRING, struct_of
from veilframe.sources.tables import KeyedTable, Table
from veilframe.streaming.ingest import distinct_records
from veilframe.streaming.runtime import Progress, start_foreach_batch_query
from veilframe.workspace import materialized

_GROUP_FIELDS = dict.fromkeys(QUASI_IDENTIFIERS, STRING)
_MEMBER_SCHEMA = struct_of(record_id=BIGINT, email_provider=STRING)
_GROUP_STATE_SCHEMA = struct_of(
    **_GROUP_FIELDS, is_open=BOOLEAN, waiting=ArrayType(_MEMBER_SCHEMA)
)

RELEASED_RECORDS_SCHEMA = struct_of(
    record_id=BIGINT, **_GROUP_FIELDS, email_provider=STRING
)


def release_in_groups(
    raw: DataFrame,
    table_path: str,
    privacy: PrivacySettings,
    progress: Progress,
    k: int = MIN_GROUP_SIZE,
) -> StreamingQuery:
    """Append records to the table once their quasi-identifier group has ``k`` distinct records.

    Records are grouped by location, gender and age band. A group that reaches ``k`` is marked open
    and its later records are released immediately. Until then, its generalized records are
    buffered in a state table under the checkpoint path. The state has no TTL.
    """
    spark = raw.sparkSession
    output_table = Table(spark, table_path, RELEASED_RECORDS_SCHEMA)
    state_path = f"{progress.path}/groups"
    state_table = KeyedTable(
        spark, state_path, _GROUP_STATE_SCHEMA, QUASI_IDENTIFIERS, keep_history=False
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        is_open = col("is_open")
        with (
            materialized(batch_df) as incoming_df,
            materialized(
                _update_pending_groups(incoming_df, state_table.read(of=incoming_df), k)
            ) as groups_df,
        ):
            pending_df = groups_df.filter(~is_open).select(inline("newcomers"))
            # Join on record_id rather than the group key to avoid skew from large groups.
            releasable_df = incoming_df.join(pending_df, "record_id", "left_anti")
            flushed_df = groups_df.filter(is_open).select(
                *QUASI_IDENTIFIERS, inline("waiting")
            )
            # Upsert the state last, so a batch replayed between the two writes sees it unchanged.
            output_table.append(releasable_df.unionByName(flushed_df), load_id)
            updated_buffer = when(~is_open, concat("waiting", "newcomers"))
            state_table.upsert(groups_df.withColumn("waiting", updated_buffer), load_id)

    return start_foreach_batch_query(
        distinct_records(raw, privacy),
        process_batch,
        progress,
        [output_table, state_table],
    )


def _update_pending_groups(
    incoming_df: DataFrame, state_df: DataFrame, k: int
) -> DataFrame:
    """Return the batch's pending groups with their buffer, new records and updated ``is_open``."""
    # Collect at most k new records per group, since that is enough to reach the threshold.
    new_members_df = (
        top_n_per_group(incoming_df, QUASI_IDENTIFIERS, ["record_id"], k)
        .groupBy(*QUASI_IDENTIFIERS)
        .agg(collect_list(struct(*_MEMBER_SCHEMA.names)).alias("newcomers"))
    )
    return (
        null_safe_join(new_members_df, state_df, QUASI_IDENTIFIERS, "left")
        .filter(~col("is_open").eqNullSafe(True))
        .withColumn("waiting", coalesce("waiting", array()))
        .withColumn("is_open", array_size("waiting") + array_size("newcomers") >= k)
    )
