"""Tests for the helpers shared by all corpus operators."""

import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when, xxhash64

from tests.llm.corpus import documents
from tests.support import collect_sorted_rows
from veilframe.llm.documents import (
    drop_rows_by_key,
    flag_possible_matches,
    select_kept_documents,
    select_keyed_texts,
    split_text_batch,
)
from veilframe.llm.sampling import balanced_sample, in_fold


@pytest.mark.parametrize(("filter_words", "n_flagged"), [(1 << 20, 1000), (1, 3000)])
def test_bitmap_filter_has_no_false_negatives_even_when_saturated(
    spark, filter_words, n_flagged
):
    df = spark.range(3000)
    flagged = flag_possible_matches(
        df, df.filter("id % 3 = 0"), "id", filter_words
    ).filter("possible")
    flagged_ids = {row.id for row in flagged.collect()}
    assert flagged_ids >= set(range(0, 3000, 3))
    assert len(flagged_ids) == n_flagged


def test_rows_are_keyed_by_id_and_text(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, None), (2, "c")]
    )
    keep_flags = select_keyed_texts(docs).withColumn("kept", col("text") == "a")
    selected = select_kept_documents(docs, keep_flags)
    remaining = drop_rows_by_key(docs, keep_flags.filter("kept"))
    assert selected.dtypes == remaining.dtypes == docs.dtypes
    assert collect_sorted_rows(selected.select("doc_id", "text")) == [
        (None, "a"),
        (1, "a"),
    ]
    assert collect_sorted_rows(remaining.select("doc_id", "text")) == [
        (None, None),
        (1, "b"),
        (2, "c"),
    ]


def test_batch_splitting_keeps_texts_intact_and_in_order():
    texts = pa.array(["aaa", None, "bb", "c" * 20, "", "d"])
    batches = [batch.to_pylist() for batch in split_text_batch(texts, 4)]
    assert batches == [["aaa", None, "bb"], ["c" * 20], ["", "d"]]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    label = when(col("id") < 30, "rare").when(col("id") < 9000, "common")
    df = spark.range(10_000).withColumn("label", label)
    sampling_hash = xxhash64("id")
    samples = [
        collect_sorted_rows(
            balanced_sample(df.repartition(n), "label", sampling_hash, 200)
        )
        for n in (1, 5)
    ]
    assert samples[0] == samples[1]
    counts = Counter(label for _, label in samples[0])
    assert counts.keys() == {"rare", "common"}
    assert counts["rare"] == 30 and 70 <= counts["common"] <= 130
    with pytest.raises(ValueError, match="more values"):
        balanced_sample(df, "id", sampling_hash, 200)


def test_folds_are_assigned_by_crc32_of_id(spark):
    docs = documents(spark, [(doc_id, "") for doc_id in (None, *range(-5, 20))])
    expected = [(n,) for n in range(-5, 20) if zlib.crc32(str(n).encode()) % 4 == 2]
    assert collect_sorted_rows(docs.filter(in_fold(2, 4)).select("doc_id")) == expected
    assert docs.filter(~in_fold(2, 4)).count() == 26 - len(expected)
