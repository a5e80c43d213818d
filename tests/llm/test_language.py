"""Tests for the byte-level CNN, using synthetic languages with different letter frequencies."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, inline

from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_rows
from veilframe.llm import byte_cnn
from veilframe.llm.language import (
    fit_language_model,
    filter_by_language_score,
    predict_language,
)

ALPHABETS_BY_LANGUAGE = {"aa": "aaaeiklmnst", "bb": "aeiiikkmnrt", "cc": "аеиклмнст"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 40, ALPHABETS_BY_LANGUAGE[lang]), lang)
        for n, lang in enumerate(list(ALPHABETS_BY_LANGUAGE) * 60)
    ]
    rows += [(None, None, "aa"), (200, "123", "dd"), (201, "unlabelled", None), rows[0]]
    return fit_language_model(documents(spark, rows, ", lang string"), steps=200)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filters = tuple(rng.normal(size=(width, 256, 2)) for width in (1, 3))
    network = byte_cnn.ByteCnn(
        filters, *(rng.normal(size=shape) for shape in (4, (4, 3), 3))
    )
    windows = rng.integers(0, 5, (6, 8))
    labels = rng.integers(0, 3, 6)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        step = 1e-7 * rng.normal(size=parameter.shape)
        loss_before = compute_loss()
        parameter += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_predicts_language_of_unseen_texts(model):
    assert model.languages == tuple(ALPHABETS_BY_LANGUAGE)
    languages = list(ALPHABETS_BY_LANGUAGE) * 50
    texts = [
        generate_text(1000 + n, 25, ALPHABETS_BY_LANGUAGE[lang])
        for n, lang in enumerate(languages)
    ]
    predictions = model.predict(pa.array(texts)).field("lang").to_pylist()
    assert np.mean(np.array(predictions) == languages) >= 0.98


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    mixed_text = f"{generate_text(1, 100_000, ALPHABETS_BY_LANGUAGE['aa'])} {generate_text(2, 300_000, ALPHABETS_BY_LANGUAGE['bb'])}"
    rows = [
        (1, mixed_text),
        (2, None),
        (3, ""),
        (4, "12 € ½ 😀"),
        (None, "клен"),
        (None, "клен"),
    ]
    docs = documents(spark, rows)
    predictions = collect_sorted_rows(
        docs.select("doc_id", inline(array(predict_language(col("text"), model))))
    )
    assert [row[:2] for row in predictions[:3]] == [
        (None, "cc"),
        (None, "cc"),
        (1, "bb"),
    ]
    assert predictions[2][2] == pytest.approx(0.75, abs=0.05)
    assert predictions[3:] == [(2, "und", 0.0), (3, "und", 0.0), (4, "und", 0.0)]

    filtered = filter_by_language_score(docs, model, min_score=0.85)
    assert filtered.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered.select("text")) == [("клен",), ("клен",)]


def test_model_trained_without_labels_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, [(1, "text", None)], ", lang string"))
    assert model.predict(pa.array(["text"])).to_pylist() == [
        {"lang": "und", "score": 0.0}
    ]
