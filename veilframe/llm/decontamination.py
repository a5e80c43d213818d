"""Benchmark decontamination by size-partitioned MinHash containment search.

A short test item inside a long document has a Jaccard similarity near zero, so comparing two
sketches would miss it. Containment MinHash sketches only the item and looks up its min-hashes among
all shingles of the document (Koslicki and Zabeti, 2019). Items are partitioned by size, and each
partition's parameters are derived from its upper bound (Zhu et al., "LSH Ensemble", 2016). Here the
sketch size exceeds the number of shingles a match may be missing, so there are no false negatives.
Candidates are then verified against the actual shingles.

Only built-in Spark functions are used, and only the texts of candidates are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    floor,
    least,
    lit,
    log2,
    lower,
    md5,
    regexp_extract_all,
    row_number,
    unhex,
)

from veilframe.llm.documents import (
    drop_rows_by_key,
    flag_possible_matches,
    select_keyed_texts,
    join_document_text,
)
from veilframe.llm.words import explode_ngram_hashes, ngram_hashes, shingle_set
from veilframe.operators.joins import join_summary
from veilframe.workspace import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SearchSettings:
    """Match criteria, plus two tuning parameters that affect only performance.

    At least ``min_percent`` of an item's distinct shingles must occur in the document. A sketch has
    ``spare_minima`` more values than a match may be missing, so a single common phrase does not
    produce a candidate. An index of up to ``max_broadcast_rows`` rows is broadcast; a larger one
    uses a shuffle join.
    """

    shingle_words: int = 5
    min_percent: int = 80
    spare_minima: int = 3
    max_broadcast_rows: int = 2_000_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_percent <= 100
            or min(self.shingle_words, self.spare_minima) < 1
        ):
            raise ValueError(
                "min_percent must be 1 to 100, and the other settings at least 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Find the benchmark items (``item_id``, ``text``) contained in each document.

    Returns one row per matching pair, with ``key``, ``doc_id``, ``item_id``, ``item_shingles``,
    ``shared_shingles`` and the ``containment`` ratio. Words are case-insensitive runs of letters
    and digits. An item shorter than one shingle must occur in full. Items and documents that are
    null or have no words never match. Duplicate rows are reported once, and null ids are preserved.
    Other columns are ignored. Texts are never truncated, and empty input returns no rows.
    """
    tokenized = benchmark.select("item_id", _tokenize_words().alias("words")).filter(
        F.size("words") > 0
    )
    tokenized = tokenized.withColumn("item", unhex(md5(array_join("words", " "))))
    # Deduplicate items with identical words so each is searched for only once.
    items = materialize(
        tokenized.select("item", "words")
        .distinct()
        .withColumn("width", least(F.size("words"), lit(settings.shingle_words)))
    )
    candidates = materialize(
        find_candidates(docs, build_sketch_index(items, settings), settings)
    )
    matches = _verify_candidates(candidates, docs, items, settings)
    return matches.join(tokenized.select("item", "item_id").distinct(), "item").select(
        "key",
        "key.doc_id",
        "item_id",
        "item_shingles",
        "shared_shingles",
        (col("shared_shingles") / col("item_shingles")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Drop the documents matched by ``find_contamination``, preserving all columns."""
    return drop_rows_by_key(docs, find_contamination(docs, benchmark, settings))


def build_sketch_index(items: DataFrame, settings: SearchSettings) -> DataFrame:
    """Build an index with one row per item and min-hash, plus the hit count required for a match.

    Partition p holds items with up to 2**p shingles. Shingles shared by many items, such as
    question boilerplate, are ranked last to keep them out of the sketches.
    """
    hashes = array_distinct(ngram_hashes(col("words"), col("width")))
    shingles = items.select("item", "width", hashes.alias("hashes")).select(
        "item", "width", F.size("hashes").alias("size"), explode("hashes").alias("hash")
    )
    shingle_counts = shingles.groupBy("hash").agg(count("*").alias("n_items"))
    rank = row_number().over(Window.partitionBy("item").orderBy("n_items", "hash"))

    def max_missing(size: Column) -> Column:
        return floor(size.cast("long") * (100 - settings.min_percent) / 100)

    size = col("size")
    partition_bound = F.pow(lit(2), ceil(log2(size)))
    sketch_size = least(size, max_missing(partition_bound) + settings.spare_minima)
    return materialize(
        join_summary(shingles, shingle_counts, ["hash"], "n_items")
        .withColumn("rank", rank)
        .filter(col("rank") <= sketch_size)
        .select(
            "hash", "item", "width", (sketch_size - max_missing(size)).alias("needed")
        )
    )


def find_candidates(
    docs: DataFrame, index: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Return (``key``, ``item``) pairs where the document has enough of the item's min-hashes."""
    row_counts_by_width = dict(index.groupBy("width").count().collect())
    tokenized = select_keyed_texts(docs).select("key", _tokenize_words().alias("words"))
    probes = explode_ngram_hashes(tokenized, sorted(row_counts_by_width))
    if sum(row_counts_by_width.values()) <= settings.max_broadcast_rows:
        index = broadcast(index)
    else:
        probes = flag_possible_matches(probes, index, "hash").filter("possible")
    return (
        probes.join(index, "hash")
        .groupBy("key", "item", "width", "needed")
        .agg(count_distinct("hash").alias("hits"))
        .filter("hits >= needed")
        .select("key", "item", "width")
    )


def _verify_candidates(
    candidates: DataFrame, docs: DataFrame, items: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Verify containment on the shingle text, tokenizing each document once for all its items."""
    shingles = shingle_set(col("words"), col("width"))
    candidate_shingles = (
        candidates.join(items.select("item", shingles.alias("shingles")), "item")
        .withColumn("item_shingles", F.size("shingles").cast("long"))
        .select("key", "item", "item_shingles", explode("shingles").alias("shingle"))
    )
    doc_shingles = (
        join_document_text(candidates.select("key", "width").distinct(), docs)
        .select("key", "width", _tokenize_words().alias("words"))
        .select("key", explode(shingles).alias("shingle"))
    )
    item_shingles = items.select(explode(shingles).alias("shingle"))
    doc_shingles = flag_possible_matches(doc_shingles, item_shingles, "shingle").filter(
        "possible"
    )
    return (
        candidate_shingles.join(doc_shingles, ["key", "shingle"])
        .groupBy("key", "item", "item_shingles")
        .agg(count("*").alias("shared_shingles"))
        .filter(
            100 * col("shared_shingles") >= settings.min_percent * col("item_shingles")
        )
    )


def _tokenize_words() -> Column:
    return regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)
