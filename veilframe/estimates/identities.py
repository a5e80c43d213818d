"""Identity resolution for duplicate person records, which inflate counts and group sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit

from veilframe.functions.contacts import mailbox, phone_number
from veilframe.operators.components import MAX_TASK_EDGES, connected_components
from veilframe.operators.groups import rows_in_small_groups
from veilframe.records import deduplicate_records


def resolve_identities(
    raw_df: DataFrame,
    max_records_per_contact: int = 25,
    max_task_edges: int = MAX_TASK_EDGES,
) -> DataFrame:
    """Cluster records that are transitively linked by shared email addresses or phone numbers.

    Contacts shared by more than ``max_records_per_contact`` records are ignored as placeholders.
    ``cluster_id`` is the cluster's smallest ``record_id``.
    """
    records_df = deduplicate_records(
        raw_df,
        mailbox(col("email")).alias("mailbox"),
        phone_number(col("phone")).alias("number"),
    )
    # Only emails contain an @, so both contact types can share a column without collisions.
    contacts_df = records_df.select(
        "record_id", explode(array("mailbox", "number")).alias("contact")
    )
    valid_contacts_df = rows_in_small_groups(
        contacts_df.filter(col("contact").isNotNull()),
        ["contact"],
        "record_id",
        max_records_per_contact,
    )
    # Linking each record to its contact's smallest ID gives the same components as pairwise edges.
    min_record_id = F.min("record_id").over(Window.partitionBy("contact"))
    edges_df = valid_contacts_df.select(
        min_record_id.alias("src"), col("record_id").alias("dst")
    )
    clusters_df = connected_components(
        edges_df.filter(col("src") != col("dst")), max_task_edges
    )
    return (
        deduplicate_records(raw_df)
        .join(clusters_df.withColumnRenamed("vertex", "record_id"), "record_id", "left")
        .select(
            "record_id",
            coalesce("component", "record_id").alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )
