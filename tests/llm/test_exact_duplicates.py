"""Tests for exact deduplication."""

from pyspark.sql.functions import col, lower

from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_rows
from veilframe.llm.documents import select_keyed_texts
from veilframe.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_candidate_ids,
)

LONG_TEXT = generate_text(1, 150_000)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        *((1, "ab"), (2, "a b"), (3, "a\tb"), (None, "ab\r"), (4, "a\xa0b"), (5, "Ab")),
        *((6, None), (7, ""), (8, " \n\x0b\x0c")),
        *((9, LONG_TEXT + "x"), (10, LONG_TEXT + "y"), (11, LONG_TEXT + " y")),
        *((12, "twice"), (12, "twice"), (None, "nameless")),
    ]
    docs = documents(spark, rows)
    assert collect_sorted_rows(find_exact_duplicates(docs).drop("key")) == [
        (None, None, 1, True),
        (None, 2, 4, False),
        *(
            (1, 2, 4, False),
            (2, 2, 4, True),
            (3, 2, 4, False),
            (4, 4, 1, True),
            (5, 5, 1, True),
        ),
        *((6, 8, 3, False), (7, 8, 3, False), (8, 8, 3, True)),
        *((9, 9, 1, True), (10, 11, 2, False), (11, 11, 2, True)),
        *((12, 12, 2, True), (12, 12, 2, True)),
    ]
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [row[0] for row in collect_sorted_rows(deduplicated)] == [
        None,
        2,
        4,
        5,
        8,
        9,
        11,
        12,
    ]


def test_only_texts_that_share_length_and_prefix_are_hashed_in_full(spark):
    rows = [(1, "abcd1"), (2, "abcd2"), (3, "xbcd1"), (4, "abcd11")]
    candidate_ids = find_candidate_ids(
        select_keyed_texts(documents(spark, rows)), col("text"), 4
    )
    assert collect_sorted_rows(candidate_ids) == [(1,), (2,)]


def test_handles_heavily_skewed_duplicate_group(spark):
    docs = documents(
        spark, [(n, "same" if n % 4 else f"text {n}") for n in range(8000)]
    )
    groups = find_exact_duplicates(docs).filter("group_size > 1 OR NOT kept")
    assert collect_sorted_rows(
        groups.groupBy("keep_id", "group_size", "kept").count()
    ) == [
        (1, 6000, False, 5999),
        (1, 6000, True, 1),
    ]


def test_supports_custom_normalization(spark):
    docs = documents(spark, [(1, "Ab"), (2, "aB"), (3, "a b")])
    assert collect_sorted_rows(drop_exact_duplicates(docs, lower).select("doc_id")) == [
        (1,),
        (3,),
    ]
