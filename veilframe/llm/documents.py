"""Shared helpers for corpus operators: row keys, and joins that shuffle as little text as possible.

A corpus is any table with an integer ``doc_id`` and a string ``text``. Both may contain duplicates
and nulls. Null text is treated as empty, and rows are identified by a composite key of id and text.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from veilframe.session import session_settings
from veilframe.workspace import materialize

# Maximum size of a broadcast bitmap filter in 64-bit words, regardless of how many values it holds.
BITMAP_FILTER_WORDS = 1 << 20


def row_key() -> Column:
    """Build a non-null key from the document id and text hash. Only duplicate rows share a key."""
    return struct(_doc_id_column(), xxhash64(_text_column()).alias("text_hash")).alias(
        "key"
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``key``, ``doc_id`` and a non-null ``text``, to avoid column name collisions."""
    return docs.select(row_key(), _doc_id_column(), _text_column())


def flag_possible_matches(
    df: DataFrame,
    lookup: DataFrame,
    column: str,
    filter_words: int = BITMAP_FILTER_WORDS,
) -> DataFrame:
    """Add a ``possible`` flag marking rows whose ``column`` value may occur in ``lookup``.

    Lookup values are hashed into a fixed-size bitmap that is broadcast, so ``df`` isn't shuffled.
    Like a Bloom filter, it has no false negatives. False positives increase as the bitmap fills,
    which adds downstream work but never changes a result.
    """
    bit_index = pmod(xxhash64(column), lit(64 * filter_words))
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap = lookup.groupBy(word_index.alias("_word_no")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = coalesce(col("_bits").bitwiseAND(bit_mask) != 0, lit(False))
    joined = df.join(broadcast(bitmap), word_index == col("_word_no"), "left")
    return joined.select(*df.columns, is_set.alias("possible"))


def join_document_text(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join the document ``text`` onto ``df`` by ``key``, prefiltering to reduce the shuffle."""
    texts = flag_possible_matches(
        docs.select(_doc_id_column(), "text"), df.select("key.doc_id"), "doc_id"
    )
    candidates = select_keyed_texts(texts.filter("possible")).select("key", "text")
    return df.join(_deduplicate_by_key(candidates, lit(0)), "key")


def select_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows marked ``kept``, deduplicated by key and preserving all columns.

    ``keep_flags`` must have a ``key`` and a ``kept`` flag for every row of ``docs``.
    """
    key_counts = keep_flags.groupBy("key", "kept").count()
    affected_keys = materialize(key_counts.filter("count > 1 OR NOT kept"))
    unmatched, candidates = _split_by_possible_match(docs, affected_keys)
    tiebreaker = col("row").dropFields("text").cast("string")
    retained = _deduplicate_by_key(candidates, tiebreaker).join(
        affected_keys.filter("NOT kept"), "key", "anti"
    )
    return unmatched.union(retained).select("row.*")


def drop_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``key`` is in ``keys``, preserving all columns."""
    keys = materialize(keys.select("key"))
    unmatched, candidates = _split_by_possible_match(docs, keys)
    return unmatched.union(candidates.join(keys, "key", "anti")).select("row.*")


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to Python to a few megabytes."""
    return session_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


def split_text_batch(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Split a batch into chunks of whole texts that exceed ``max_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    return (texts[start:end] for start, end in zip(boundaries, boundaries[1:]))


def _doc_id_column() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def _text_column() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def _split_by_possible_match(
    docs: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into definite non-matches, which need no shuffle, and candidate matches."""
    df = docs.select(_doc_id_column(), struct("*").alias("row"))
    df = flag_possible_matches(df, keys.select("key.doc_id"), "doc_id")
    df = df.select("*", "row.text").select(row_key(), "row", "possible")
    return df.filter("NOT possible").drop("possible"), df.filter("possible").drop(
        "possible"
    )


def _deduplicate_by_key(df: DataFrame, order_by: Column) -> DataFrame:
    """Keep the first row per key. Spark applies the limit before the shuffle, which avoids skew."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(order_by))
    return df.withColumn("copy_no", row_number).filter("copy_no = 1").drop("copy_no")
