"""Tests for word n-gram hashing."""

import pytest
from pyspark.sql.functions import col, lit, posexplode, regexp_extract_all

from tests.samples import make_dataframe
from tests.support import get_executed_plan, sort_rows, collect_sorted_rows
from veilframe.llm.words import explode_ngram_hashes, ngram_hashes


@pytest.fixture
def texts(spark):
    word_lists = [None, [], ["a"], ["ab", "c"], ["a", "bc"], "é 😀 a a a a a a".split()]
    return make_dataframe(
        spark, enumerate(word_lists), "key bigint, words array<string>"
    )


@pytest.mark.parametrize("widths", [[], [1], [5], [2, 3, 9]])
def test_explode_ngram_hashes_matches_ngram_hashes(texts, widths):
    exploded_columns = (
        posexplode(ngram_hashes(col("words"), lit(width))) for width in widths
    )
    expected = [
        row
        for column in exploded_columns
        for row in collect_sorted_rows(texts.select("key", column))
    ]
    assert collect_sorted_rows(explode_ngram_hashes(texts, widths)) == sort_rows(
        expected
    )


def test_explode_ngram_hashes_tokenizes_once_and_avoids_interpreted_lambdas(spark):
    words = regexp_extract_all(col("id").cast("string"), lit("."), 0)
    texts_df = spark.range(200).select(col("id").alias("key"), words.alias("words"))
    plan = get_executed_plan(explode_ngram_hashes(texts_df, [2, 3]))
    assert plan.count("regexp_extract_all") == 1
    assert "lambda" not in plan
