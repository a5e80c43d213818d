"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

Each stage keeps only the rows whose group still has more than one member. The first scan computes
the length and prefix hash of every text. The second computes full hashes for the remaining
candidates, selected with a bitmap filter so that no text is shuffled. Group sizes are counted
before rows are shuffled, which handles skew even when a single text dominates the corpus.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnull,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)

from veilframe.llm.documents import (
    flag_possible_matches,
    select_kept_documents,
    select_keyed_texts,
)
from veilframe.operators.joins import join_summary
from veilframe.workspace import materialize

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

Normaliser = Callable[[Column], Column]


def without_whitespace(text: Column) -> Column:
    for character in ASCII_WHITESPACE:
        text = replace(text, lit(character))
    return text


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = without_whitespace,
    prefix_length: int = 128,
    report: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Group documents with identical normalised text and choose a canonical document per group.

    Returns one row per input row, with ``key``, ``doc_id``, ``keep_id``, ``group_size``, ``kept``
    and a column for each expression over ``text`` in ``report``. The document with the longest
    original text is kept, with ties broken by smallest id (nulls last). Null and empty texts form
    one group. Duplicate rows all count towards the group size and get the same ``kept`` flag. Other
    columns are ignored. Texts are never truncated, and empty input returns no rows.
    """
    report = report or {}
    texts = select_keyed_texts(docs)
    content = normalise(col("text"))
    # Arrays compare lexicographically, so the minimum sort key identifies the row to keep.
    sort_key = array(
        -length("text"), isnull("doc_id").cast("int"), "doc_id", col("key.text_hash")
    )
    df = materialize(
        flag_possible_matches(
            texts, find_candidate_ids(texts, content, prefix_length), "doc_id"
        ).select(
            "key",
            "doc_id",
            sort_key.alias("claim"),
            when(col("possible"), unhex(sha2(content, 256))).alias("full_hash"),
            *(expr.alias(name) for name, expr in report.items()),
        )
    )
    hashed = df.filter(col("full_hash").isNotNull())
    groups = materialize(
        hashed.groupBy("full_hash").agg(
            F.min("claim").alias("best"), count("*").alias("size")
        )
    )
    grouped = join_summary(hashed, groups, ["full_hash"], "size")
    singletons = df.filter(isnull("full_hash")).withColumns(
        {"best": df.claim, "size": lit(1)}
    )
    return grouped.unionByName(singletons).select(
        "key",
        "doc_id",
        col("best")[2].alias("keep_id"),
        col("size").alias("group_size"),
        (col("claim") == col("best")).alias("kept"),
        *report,
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = without_whitespace
) -> DataFrame:
    """Keep exactly one row per ``find_exact_duplicates`` group, preserving all columns."""
    return select_kept_documents(docs, find_exact_duplicates(docs, normalise))


def find_candidate_ids(
    texts: DataFrame, content: Column, prefix_length: int
) -> DataFrame:
    """Return the ``doc_id`` of each row whose content length and prefix hash match another row."""
    df = materialize(
        texts.select("doc_id", content.alias("content")).select(
            "doc_id",
            octet_length("content").alias("length"),
            xxhash64(substring("content", 1, prefix_length)).alias("prefix_hash"),
        )
    )
    for join_keys in (["length"], ["length", "prefix_hash"]):
        duplicate_counts = materialize(
            df.groupBy(*join_keys).count().filter("count > 1")
        )
        df = (
            join_summary(df, duplicate_counts, join_keys, "count")
            .filter("count > 1")
            .drop("count")
        )
    return df.select("doc_id")
