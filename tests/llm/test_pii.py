"""Personal data. Every address, number and credential here is made up for the tests."""

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import documents, generate_text
from tests.samples import make_dataframe
from tests.support import collect_sorted_rows
from veilframe.llm import boosting
from veilframe.llm.fitting import fit_calibration, sigmoid
from veilframe.llm.pii import fit_pii_model, detect_pii, redacted
from veilframe.llm.pii_candidates import find_strict_spans
from veilframe.llm.pii_examples import generate_synthetic_examples


@pytest.fixture(scope="module")
def model():
    return fit_pii_model()


def reference_pii_spans(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(value):
        weighted = (
            d * (1 + n % 2) for n, d in enumerate(reversed(extract_digits(value)))
        )
        return sum(d - 9 * (d > 9) for d in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 13 <= len(extract_digits(v)) <= 19 and is_luhn_valid(v),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_strict_spans_match_reference_regexes_and_are_always_reported(model):
    rng, seen_kinds = random.Random(0), set()
    fragments = [
        *"@@...+ -(_é٣😀a:",
        "b.c",
        "1",
        "25.",
        "256",
        "007.",
        "4111111111111111",
        "+1 5550",
    ]
    for n in range(5000):
        text = "".join(rng.choices(fragments, k=rng.randrange(40)))
        assert find_strict_spans(text) == reference_pii_spans(text), text
        seen_kinds.update(kind for kind, *_ in reference_pii_spans(text))
        if n % 10 == 0:
            assert [
                detection[:3] for detection in model.find(text) if detection[4]
            ] == reference_pii_spans(text)
    assert len(seen_kinds) == 4


def test_trees_learn_feature_interaction_and_calibration_recovers_probabilities():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(4000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)
    trees = boosting.train(features[:3000], labels[:3000], n_trees=20, depth=3)
    assert np.mean((trees.margins(features[3000:]) > 0) == labels[3000:]) > 0.95

    calibration = fit_calibration(
        features[:, 2], rng.random(4000) < sigmoid(2 * features[:, 2] - 1)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (2, -1), abs=0.15
    )


def test_precision_and_recall_on_unseen_examples(model):
    n_positives = n_exact_matches = n_model_detections = n_false_positives = 0
    for text, spans in generate_synthetic_examples(1500, seed=1):
        pii_offsets = {
            offset for _, start, end in spans for offset in range(start, end)
        }
        detections = [
            (set(range(*bounds)), is_strict)
            for _, *bounds, _, is_strict in model.find(text)
        ]
        n_positives += bool(pii_offsets)
        n_exact_matches += bool(pii_offsets) and pii_offsets == set().union(
            *(offsets for offsets, _ in detections)
        )
        n_model_detections += sum(not is_strict for _, is_strict in detections)
        n_false_positives += sum(
            not is_strict and not offsets <= pii_offsets
            for offsets, is_strict in detections
        )
    assert (
        n_exact_matches / n_positives > 0.95
        and n_false_positives / n_model_detections < 0.03
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Write to oswina [at] mailbay [dot] example today",
            "oswina [at] mailbay [dot] example",
        ),
        ("Please call (212) 555-0142 after six.", "(212) 555-0142"),
        ("It came from 2001:db8::8a2e:7334 again", "2001:db8::8a2e:7334"),
        ("My card: 4111.1111.1111.1111, thanks", "4111.1111.1111.1111"),
        ("Pay to DE89 3704 0044 0532 0130 00 soon", "DE89 3704 0044 0532 0130 00"),
        ("their SSN is 987-65-4320.", "987-65-4320"),
        ('api_key = "q7Zp2Lx9Vb4Nc8Rt1Yw6Ks3D"', "q7Zp2Lx9Vb4Nc8Rt1Yw6Ks3D"),
        ("Phone: 2125550142 please", "2125550142"),
        ("Invoice: 2125550142 please", None),
        ("Released on 2024-03-17 at 10:30:05 for 1 250 000 euros", None),
        ("commit: 3f786850e387550fdab836ed7e6dc881de23001b", None),
    ],
)
def test_model_detects_pii_from_format_and_context(model, text, expected):
    actual = [text[start:end] for _, start, end, *_ in model.find(text)]
    assert actual == ([expected] if expected else [])


@pytest.mark.parametrize("unit", ["a", "0", "a@", "a.", "+1", "::"])
def test_adversarial_input_does_not_take_quadratic_time(model, unit):
    start_time = time.process_time()
    model.find(unit * 200_000 + "1.2.3.4")
    assert time.process_time() - start_time < 10


def test_redaction_handles_long_texts_and_edge_case_rows(spark, model):
    long_text = generate_text(1, 200_000)
    rows = [(1, f"😀 {long_text} jürgen@mailbay.example"), (2, "x +4222222222222 y")]
    docs = documents(spark, [*rows, rows[1], (3, None), (4, ""), (None, "1")])
    text_col = col("text")
    actual = docs.select(
        "doc_id", redacted(text_col, model), detect_pii(text_col, model)["start"]
    )
    assert collect_sorted_rows(actual) == [
        (None, "1", []),
        (1, f"😀 {long_text} [EMAIL]", [len(long_text) + 3, len(long_text) + 5]),
        *[(2, "x [PHONE] y", [3, 2])] * 2,
        *((3, None, []), (4, "", [])),
    ]


def test_model_learns_new_formats_from_annotated_texts(spark, model):
    def generate_sentence(seed):
        digits = generate_text(seed, 4, "123456789").replace(" ", "")
        return f"member {digits[0]}/{digits[1:8]}/{digits[8]} left"

    rows = [
        (generate_sentence(seed), [("national_id", 7, 18)]) for seed in range(80)
    ] + [(None, None)]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    custom_model = fit_pii_model(make_dataframe(spark, rows, schema), n_made_up=1500)
    assert [
        detection[:3] for detection in custom_model.find(generate_sentence(99))
    ] == [("national_id", 7, 18)]
    assert model.find(generate_sentence(99)) == []
