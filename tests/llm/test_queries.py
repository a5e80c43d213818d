"""Tests for the named corpus queries and the pipeline. All text written here is synthetic."""

import hashlib
import inspect

import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    replace_random_words,
    generate_text,
)
from tests.support import assert_matches_sql, collect_sorted_rows
from veilframe.crosscheck import has_sql
from veilframe.dataset import read_table
from veilframe.llm import queries
from veilframe.workspace import materialize

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", list(filter(has_sql, QUERIES)))
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert assert_matches_sql(query(spark, sample_dir), query, sample_dir) > 0


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_produce_empty_output(spark, corpus_folder, query):
    assert query(spark, corpus_folder()).collect() == []


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).filter("held_out")
    with_labels = predictions.join(read_table(spark, sample_dir, "documents"), "doc_id")
    assert with_labels.agg(expr("avg(int(lang = lang_pred))")).first()[0] >= 0.98


def test_toxicity_precision_and_recall_on_held_out_documents(spark, sample_dir):
    predictions = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    with_labels = predictions.join(read_table(spark, sample_dir, "labels"), "doc_id")
    counts = with_labels.selectExpr(
        "sum(toxic * predicted)", "sum(toxic)", "sum(predicted)"
    )
    n_true_positives, n_toxic, n_flagged = counts.first()
    assert n_true_positives >= 0.75 * n_toxic and n_true_positives >= 0.9 * n_flagged


def test_queries_report_expected_counts_and_digests(spark, corpus_folder):
    sample_text = "Apache License, MIT license; CC BY-NC. 1.2.3.4 a@b.example, call (212) 555-0142"
    passage = "z" * 500
    data_dir = corpus_folder(
        documents=[(1, sample_text), (2, f"é{passage}b{passage}"), (3, None)]
    )
    assert collect_sorted_rows(queries.license_labels(spark, data_dir)) == [
        (1, 18, 2, 0, 2, "apache,mit", "apache,cc-by-nc,mit", 1.0),
        (2, 1, 0, None, None, "", "", 0.0),
        (3, 0, 0, None, None, "", "", 0.0),
    ]
    assert collect_sorted_rows(queries.personal_data_spans(spark, data_dir)) == [
        (
            1,
            1,
            1,
            0,
            0,
            sha256("email:47:58,ip:39:46"),
            "email:47:58,ip:39:46,phone:65:79",
        ),
        *((doc_id, 0, 0, 0, 0, sha256(""), "") for doc_id in (2, 3)),
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, data_dir)) == [
        (1, 79, 0, 0, sha256(sample_text), 0),
        (2, 1003, 1000, 2, sha256("éb"), 0),
        (3, 0, 0, 0, sha256(""), 0),
    ]


def test_shared_passage_below_byte_threshold_is_counted_in_words_but_not_removed(
    spark, corpus_folder
):
    passage = generate_text(1, 51)
    texts = [
        f"{generate_text(2, 90)}\n{passage}",
        f"{passage} {generate_text(3, 90)}",
        generate_text(4, 300),
    ]
    data_dir = corpus_folder(documents=list(enumerate(texts)))
    assert collect_sorted_rows(queries.repeated_passages(spark, data_dir)) == [
        (doc_id, len(texts[doc_id]), 0, 0, sha256(texts[doc_id]), n_words)
        for doc_id, n_words in enumerate([51, 51, 0])
    ]


def test_each_stage_drops_only_expected_documents(spark, corpus_folder):
    duplicate_text = generate_text(1, 50)
    near_duplicate_text = generate_text(2, 200)
    benchmark_text = generate_text(3, 20)
    texts = [
        *((1, generate_text(4, 3000)), (2, None), (3, ""), (4, "12345")),
        *((5, duplicate_text), (6, duplicate_text + " "), (6, duplicate_text + " ")),
        *(
            (7, near_duplicate_text),
            (8, replace_random_words(near_duplicate_text, 1, 2)),
            (9, f"{generate_text(5, 300)} {benchmark_text}"),
        ),
        (None, generate_text(6, 30)),
    ]
    rows = [(doc_id, text, None if doc_id == 7 else "xx") for doc_id, text in texts]
    data_dir = corpus_folder(documents=rows, benchmark=[(1, benchmark_text)])
    docs = read_table(spark, data_dir, "documents").withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit(0))
    )
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))
        ]
    assert set(ids_by_stage.pop("packing")) == {None, 1, 6, 7}
    assert ids_by_stage == {
        "language_id": [None, 1, 5, 6, 6, 7, 8, 9],
        "exact_dedup": [None, 1, 6, 7, 8, 9],
        "near_dedup": [None, 1, 6, 7, 9],
        "decontamination": [None, 1, 6, 7],
    }
