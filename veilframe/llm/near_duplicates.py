"""Near-duplicate detection using HyperMinHash LSH, verified against the full shingle sets.

1. Sketch every text. Documents with identical shingle sets are reduced to one representative.
2. Bucket the representatives by LSH bands of compressed registers. Buckets with the same leader
   (smallest member) form a neighbourhood, so text is shuffled once per neighbourhood, not per band.
3. Each task processes one block of a neighbourhood. It estimates similarity from the sketches,
   verifies candidate pairs exactly, skips already connected pairs and emits a spanning forest.
4. Neighbourhoods with multiple blocks get a second pass for cross-block pairs. Their documents are
   rebucketed by their rarest shingles (prefix filtering), which keeps all similar pairs together
   but separates those that only share boilerplate. Only documents outside the largest component
   act as probes. This avoids all-pairs comparison of large duplicate clusters without losing links.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from veilframe.llm import hyperminhash
from veilframe.llm.documents import (
    flag_possible_matches,
    select_kept_documents,
    select_keyed_texts,
    limit_arrow_batch_size,
    join_document_text,
)
from veilframe.llm.shingles import ShingleSets, shingle_hashes
from veilframe.operators.components import connected_components
from veilframe.operators.joins import join_summary
from veilframe.workspace import materialize

# A pair is verified unless its estimate is this many standard errors below the threshold.
ESTIMATE_MARGIN = 6

# Use the longest bands whose false negative rate at the threshold stays within this limit.
MAX_FALSE_NEGATIVE_RATE = 1e-7


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for linking documents whose shingle Jaccard similarity is at least ``min_percent``.

    Each task compares blocks of about ``block_docs`` documents or ``block_bytes`` of text,
    whichever is smaller. These two settings bound task memory and don't affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    block_docs: int = 2048
    block_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "min_percent must be 1 to 100, and shingle_words at least 1"
            )

    @property
    def band_registers(self) -> int:
        def false_negative_rate(length: int) -> float:
            return (1 - (self.min_percent / 100) ** length) ** (
                hyperminhash.BUCKETS // length
            )

        return max(
            (
                n
                for n in range(1, 33)
                if false_negative_rate(n) <= MAX_FALSE_NEGATIVE_RATE
            ),
            default=1,
        )


def find_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per input row: ``key``, ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id in the component) and ``kept`` (whether the row has that id). Texts that are null or
    have no words never match. Rows with the same id count as one document. A row with a null id
    joins the component of documents with an identical shingle set; if there are none, it is kept
    with a null component. Other columns are ignored. Texts are never truncated, and empty input
    returns no rows.
    """
    sketched = select_keyed_texts(docs).select(
        "key",
        octet_length("text").alias("n_bytes"),
        _build_sketch_column(settings).alias("sketch"),
    )
    with limit_arrow_batch_size(docs.sparkSession):
        sketches = materialize(
            sketched.select("key", "key.doc_id", "n_bytes", "sketch.*")
        )
    member = struct("doc_id", "key", "n_bytes", "n_shingles", "registers")
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    sets = materialize(
        sketches.groupBy("set_hash")
        .agg(
            F.min(when(is_eligible, member)).alias("first"), count("*").alias("copies")
        )
        .select("set_hash", "copies", "first.*")
    )
    components = _find_components(
        sets.filter(col("doc_id").isNotNull()), docs, settings
    )
    set_labels = materialize(
        _add_component_labels(sets.select("set_hash", "copies", "doc_id"), components)
    )
    component_id = coalesce("label", "doc_id")
    return join_summary(
        sketches, set_labels.drop("doc_id"), ["set_hash"], "copies"
    ).select(
        "key",
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, deduplicated and with all input columns."""
    return select_kept_documents(docs, find_near_duplicates(docs, settings))


def _build_sketch_column(settings: SimilaritySettings) -> Column:
    @arrow_udf("n_shingles bigint, set_hash binary, registers binary")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        sizes, set_hashes, registers = [], [], []
        for text in texts.cast(pa.large_binary()):
            hashes = shingle_hashes(text.as_py(), settings.shingle_words)
            sizes.append(len(hashes))
            set_hashes.append(xxh3_128_digest(hashes))
            registers.append(hyperminhash.sketch(hashes).tobytes())
        field_names = ["n_shingles", "set_hash", "registers"]
        return pa.StructArray.from_arrays([sizes, set_hashes, registers], field_names)

    return sketch_texts("text")


def _find_components(
    sets: DataFrame, docs: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    load = greatest(col("n_bytes") / settings.block_bytes, lit(1 / settings.block_docs))
    sets = sets.select(
        "doc_id",
        "key",
        "n_shingles",
        "registers",
        # Use a hash as a surrogate key. A collision only makes two documents share neighbours.
        xxhash64("key").alias("member"),
        # Cap the load so that any two documents fit in one block, regardless of length.
        least(load, lit(0.5)).alias("load"),
    )
    members = _build_neighbourhoods(sets, _find_band_leaders(sets, settings))
    neighbourhood_sizes = materialize(
        members.groupBy("leader").agg(
            count("*").alias("n_members"), ceil(F.sum("load")).alias("n_blocks")
        )
    )
    members = join_summary(members, neighbourhood_sizes, ["leader"], "n_members")
    # Replicate the leader to every block so a duplicate cluster stays connected across blocks.
    leader_blocks = when(col("member") == col("leader"), _all_block_ids("n_blocks"))
    tiles = members.withColumns(
        {"label": col("doc_id"), "is_probe": lit(True), "probe_block": lit(0)}
    ).withColumn(
        "block", explode(leader_blocks.otherwise(array(_hash_to_block("n_blocks"))))
    )
    edges = materialize(_find_similarity_edges(tiles, docs, settings))
    components = connected_components(edges)
    if neighbourhood_sizes.filter("n_blocks > 1").isEmpty():
        return components

    multi_block_sets = sets.join(members.filter("n_blocks > 1"), "member", "left_semi")
    multi_block_sets = materialize(_add_component_labels(multi_block_sets, components))
    members = _build_neighbourhoods(
        multi_block_sets, _find_rare_shingle_leaders(multi_block_sets, docs, settings)
    )
    new_edges = materialize(
        _find_similarity_edges(
            materialize(_build_cross_component_tiles(members)), docs, settings
        )
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(edges.union(new_edges))
    )


def _build_neighbourhoods(sets: DataFrame, leaders: DataFrame) -> DataFrame:
    """Return one row per shingle set and distinct ``leader`` of its buckets."""
    by_member = leaders.groupBy("member").agg(collect_set("leader").alias("leader"))
    return materialize(
        sets.join(by_member, "member").withColumn("leader", explode("leader"))
    )


def _find_band_leaders(sets: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return one row per ``member`` and shared LSH bucket, with that bucket's ``leader``."""
    band_bytes = settings.band_registers * hyperminhash.REGISTER.itemsize
    n_bands = hyperminhash.BUCKETS // settings.band_registers
    band_hashes = (
        xxhash64(lit(band), substring("registers", band * band_bytes + 1, band_bytes))
        for band in range(n_bands)
    )
    bands = sets.select("member", explode(array(*band_hashes)).alias("bucket"))
    shared_buckets = materialize(
        bands.groupBy("bucket")
        .agg(F.min("member").alias("leader"), count("*").alias("size"))
        .filter("size > 1")
    )
    bands = flag_possible_matches(bands, shared_buckets, "bucket").filter("possible")
    return join_summary(bands, shared_buckets, ["bucket"], "size").filter("size > 1")


def _find_rare_shingle_leaders(
    sets: DataFrame, docs: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Find bucket leaders like ``_find_band_leaders``, but using prefix filtering.

    Every similar pair from different components shares a bucket. With shingles sorted by ascending
    frequency, the overlap of two documents lies at or after their first common shingle. A document
    therefore only needs buckets for positions where enough shingles remain to meet the threshold
    (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
    """

    @arrow_udf("array<bigint>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary())
        hashes = [
            shingle_hashes(text.as_py(), settings.shingle_words) for text in texts
        ]
        return pa.array(
            [values.view(np.int64) for values in hashes], pa.list_(pa.int64())
        )

    member_cols = ["member", "label", "n_shingles"]
    texts = join_document_text(sets.select("key", *member_cols), docs)
    with limit_arrow_batch_size(docs.sparkSession):
        shingles = materialize(
            texts.select(*member_cols, explode(hash_shingles("text")).alias("bucket"))
        )
    shingle_counts = materialize(shingles.groupBy("bucket").count().filter("count > 1"))

    percent = settings.min_percent
    size = col("n_shingles")
    remaining = col("remaining")
    rank = row_number().over(Window.partitionBy(member_cols).orderBy("count", "bucket"))
    prefixes = materialize(
        join_summary(shingles, shingle_counts, ["bucket"], "count")
        .withColumn("remaining", size - rank + 1)
        .filter(isnotnull("count") & (100 * remaining >= percent * size))
    )
    cross_component_buckets = materialize(
        prefixes.groupBy("bucket")
        .agg(
            count("*").alias("n_members"),
            F.min("member").alias("leader"),
            F.min(size).alias("smallest"),
            (F.min("label") < F.max("label")).alias("is_mixed"),
        )
        .filter("is_mixed")
    )
    can_match = (100 + percent) * remaining >= percent * (size + col("smallest"))
    return join_summary(
        prefixes, cross_component_buckets, ["bucket"], "n_members"
    ).filter(can_match)


def _build_cross_component_tiles(members: DataFrame) -> DataFrame:
    """Build tiles pairing members outside a neighbourhood's largest component with all members."""
    component_sizes = members.groupBy("leader", "label").agg(
        count("*").alias("size"), F.sum("load").alias("load")
    )
    largest_component = F.max(struct("size", "label", "load"))
    tile_plans = materialize(
        component_sizes.groupBy("leader").agg(
            F.sum("size").alias("n_members"),
            count("*").alias("n_parts"),
            largest_component["label"].alias("main_label"),
            ceil(F.sum("load")).alias("n_blocks"),
            ceil(F.sum("load") - largest_component["load"]).alias("n_probe_blocks"),
        )
    )
    members = join_summary(members, tile_plans, ["leader"], "n_members").filter(
        "n_parts > 1"
    )
    probes = (
        members.filter("label != main_label")
        .withColumns(
            {"is_probe": lit(True), "probe_block": _hash_to_block("n_probe_blocks")}
        )
        .withColumn("block", explode(_all_block_ids("n_blocks")))
    )
    targets = members.withColumns(
        {"is_probe": lit(False), "block": _hash_to_block("n_blocks")}
    )
    targets = targets.withColumn(
        "probe_block", explode(_all_block_ids("n_probe_blocks"))
    )
    return probes.unionByName(targets)


def _find_similarity_edges(
    tiles: DataFrame, docs: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    tile_cols = ["leader", "block", "probe_block"]
    return (
        join_document_text(tiles, docs)
        .select(*tile_cols, "label", "is_probe", "n_shingles", "registers", "text")
        .groupBy(*tile_cols)
        .applyInArrow(
            lambda tile: _find_edges_in_tile(tile, settings), "src bigint, dst bigint"
        )
    )


def _find_edges_in_tile(tile: pa.Table, settings: SimilaritySettings) -> pa.Table:
    """Compare each probe with all rows of other components; return one edge for each merge."""
    percent = settings.min_percent
    threshold = settings.min_percent / 100
    labels = tile["label"].to_numpy().copy()
    sizes = tile["n_shingles"].to_numpy()
    registers = np.frombuffer(
        b"".join(tile["registers"].to_pylist()), hyperminhash.REGISTER
    )
    sketches = hyperminhash.Sketches(registers.reshape(len(tile), -1), sizes)
    shingle_sets = None
    edges = []
    is_unvisited = np.ones(len(tile), bool)
    for probe in np.flatnonzero(tile["is_probe"]):
        is_unvisited[probe] = False
        passes_size_filter = 100 * np.minimum(
            sizes, sizes[probe]
        ) >= percent * np.maximum(sizes, sizes[probe])
        candidates = np.flatnonzero(
            is_unvisited & passes_size_filter & (labels != labels[probe])
        )
        estimates, n_buckets = sketches.jaccard(probe, candidates)
        std_error = np.sqrt(threshold * (1 - threshold) / n_buckets)
        candidates = candidates[estimates >= threshold - ESTIMATE_MARGIN * std_error]
        if not len(candidates):
            continue
        if shingle_sets is None:
            texts = tile["text"].cast(pa.large_binary()).to_pylist()
            shingle_sets = ShingleSets(texts, settings.shingle_words)
        n_shared = shingle_sets.shared(probe, candidates)
        n_union = shingle_sets.sizes[probe] + shingle_sets.sizes[candidates] - n_shared
        matched_labels = np.unique(
            labels[candidates[100 * n_shared >= percent * n_union]]
        )
        edges += [(labels[probe], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"src": src, "dst": dst})


def _add_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    doc_components = components.select(col("vertex").alias("doc_id"), "component")
    label = coalesce("component", "doc_id").alias("label")
    return df.join(doc_components, "doc_id", "left").select(*df.columns, label)


def _hash_to_block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("leader", "key"), n_blocks_col)


def _all_block_ids(n_blocks_col: str) -> Column:
    return sequence(lit(0), col(n_blocks_col) - 1)
