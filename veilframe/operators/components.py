"""Connected components by randomised contraction.

Each pass assigns every vertex a leader, the lowest-hash vertex among itself and its neighbours, and
rewrites the edges to connect leaders. A constant fraction of the vertices is eliminated per pass,
so even a single long chain takes a logarithmic number of passes over shrinking data. See
Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from veilframe.operators.joins import join_summary
from veilframe.workspace import materialize

# Processing this many remaining edges in a single task takes 16 MB and about a second.
MAX_TASK_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Find the connected components of undirected edges with bigint columns ``src`` and ``dst``.

    Returns each ``vertex`` with its component's smallest vertex as ``component`` and its ``size``.
    """
    edges = materialize(edges.select("src", "dst"))
    leaders_by_pass = []
    while not leaders_by_pass or edges.count() > max_task_edges:
        leaders_by_pass.append(
            materialize(_choose_leaders(edges, pass_no=len(leaders_by_pass)))
        )
        edges = materialize(_contract_edges(edges, leaders_by_pass[-1]))

    labels = edges.coalesce(1).mapInArrow(
        _label_components_locally, "vertex bigint, label bigint"
    )
    for leaders in reversed(leaders_by_pass):
        labels = materialize(
            leaders.join(
                labels.withColumnRenamed("vertex", "leader"), "leader", "left"
            ).select("vertex", coalesce("label", "leader").alias("label"))
        )
    summary = labels.groupBy("label").agg(
        F.min("vertex").alias("component"), count("*").alias("size")
    )
    return join_summary(labels, summary, ["label"], "size").drop("label")


def _choose_leaders(edges: DataFrame, pass_no: int) -> DataFrame:
    src_hash, dst_hash = (
        xxhash64(lit(pass_no), endpoint) for endpoint in ("src", "dst")
    )
    candidates = edges.select(
        explode(array("src", "dst")).alias("vertex"),
        when(src_hash < dst_hash, col("src")).otherwise(col("dst")).alias("leader"),
        least(src_hash, dst_hash).alias("hash"),
    )
    return candidates.groupBy("vertex").agg(
        min_by("leader", "hash").alias("leader"), count("*").alias("degree")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint, other in (("src", "dst"), ("dst", "src")):
        joined = join_summary(
            edges, leaders.withColumnRenamed("vertex", endpoint), [endpoint], "degree"
        )
        edges = joined.select(col("leader").alias(endpoint), other)
    return (
        edges.filter(col("src") != col("dst"))
        .select(least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
        .distinct()
    )


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label a graph known to fit in one task, using union-find with path compression."""
    edge_arrays = [np.stack([batch["src"], batch["dst"]]) for batch in batches]
    if not edge_arrays:
        return
    vertices, vertex_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
    src, dst = vertex_indices.reshape(2, -1)
    root = np.arange(len(vertices))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"vertex": vertices, "label": vertices[root]})
