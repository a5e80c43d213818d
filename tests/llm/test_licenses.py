"""Tests for license detection."""

import random
import re

import pytest
from pyspark.sql.functions import size

from tests.llm.corpus import documents, generate_text
from tests.support import get_executed_plan, sort_rows, collect_sorted_rows
from veilframe.llm.license_templates import (
    FAMILY_NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from veilframe.llm.licenses import find_license_spans, scan_licenses


def words_of(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def test_finds_every_contiguous_phrase_match(spark):
    rng = random.Random(0)
    vocabulary = "MIT mit MİT license LICENSE licensé apache general public public_license 2".split()
    texts = [
        "".join(
            rng.choice(vocabulary) + rng.choice([*"  \n-_", ", ", "\xa0"])
            for _ in range(60)
        )
        for _ in range(40)
    ]
    texts.append(generate_text(1, 100_000) + " mit license" * 2000)
    expected = []
    for doc_id, doc_words in enumerate(map(words_of, texts)):
        for template in FAMILY_NAME_TEMPLATES:
            phrase = words_of(template.text)
            match_starts = (
                n
                for n in range(len(doc_words))
                if doc_words[n : n + len(phrase)] == phrase
            )
            expected += [
                (doc_id, n, n + len(phrase), template.label, 1.0) for n in match_starts
            ]
    actual = find_license_spans(
        documents(spark, enumerate(texts)), FAMILY_NAME_TEMPLATES
    )
    assert collect_sorted_rows(actual.drop("key", "template")) == sort_rows(expected)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_executed_plan(actual))


def test_merges_matches_only_on_nearby_alignment_diagonals(spark):
    words = generate_text(1, 42).split()
    segments = [" ".join(words[start : start + 14]) for start in (0, 14, 28)]
    texts = [
        "one two " + " ".join(words),
        " ".join([*words[:14], "by", "the", "way", *words[14:28], *words[30:]]),
        " ".join(words * 2),
        f" {generate_text(2, 30)} ".join(segments),
        " ".join(reversed(segments)),
        " ".join(words[:20]),
    ]
    templates = [LicenseTemplate("own", "own", " ".join(words))]
    actual = find_license_spans(documents(spark, enumerate(texts)), templates)
    assert collect_sorted_rows(
        actual.select("doc_id", "first_word", "end_word", "score")
    ) == [
        (0, 2, 44, 1.0),
        (1, 0, 43, 34 / 40),
        (2, 0, 42, 1.0),
        (2, 42, 84, 1.0),
    ]


def test_detects_standard_notices_with_missing_prefix(spark):
    texts = [
        f"{generate_text(n, 20)} {notice.text[15:]}"
        for n, notice in enumerate(NOTICE_TEMPLATES)
    ]
    actual = find_license_spans(documents(spark, enumerate(texts)), NOTICE_TEMPLATES)
    assert collect_sorted_rows(actual.select("doc_id", "label")) == list(
        enumerate(n.label for n in NOTICE_TEMPLATES)
    )


def test_scan_returns_one_result_per_input_row(spark):
    rows = [
        (1, "MIT License"),
        (1, "MIT License"),
        (1, "none"),
        (None, "CC BY-NC"),
        (2, None),
    ]
    actual = scan_licenses(documents(spark, [*rows, (3, "")]))
    assert collect_sorted_rows(actual.select("doc_id", "n_words", "spans.label")) == [
        *((None, 3, ["cc-by-nc"]), (1, 1, []), (1, 2, ["mit"]), (1, 2, ["mit"])),
        *((2, 0, []), (3, 0, [])),
    ]


def test_only_non_alphanumeric_ascii_characters_delimit_words(spark):
    code_points = [*range(0x100), 0x2028, 0xD7FF, 0xE000, 0xFFFF, 0x10000, 0x10FFFF]
    rows = [(code_point, f"MIT{chr(code_point)}License") for code_point in code_points]
    actual = scan_licenses(documents(spark, rows), FAMILY_NAME_TEMPLATES)
    word_counts = [(code_point, len(words_of(text))) for code_point, text in rows]
    assert collect_sorted_rows(actual.select("doc_id", "n_words", size("spans"))) == [
        (code_point, n_words, n_words - 1) for code_point, n_words in word_counts
    ]


def test_empty_template_list_raises(spark):
    with pytest.raises(ValueError, match="Templates"):
        find_license_spans(documents(spark, []), [])
