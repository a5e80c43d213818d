"""Tests for HyperMinHash sketches, and for near-duplicate detection against an all-pairs baseline."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import documents, replace_random_words, generate_text
from tests.support import sort_rows, collect_sorted_rows
from veilframe.llm import hyperminhash
from veilframe.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from veilframe.llm.shingles import ShingleSets, shingle_hashes


def shingles(text, width):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_near_duplicates(rows, settings):
    shingle_sets = {
        doc_id: shingles(text, settings.shingle_words) for doc_id, text in rows
    }
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * len(left & right) >= settings.min_percent * len(left | right):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (n, len(shingle_sets[n]), min(clusters[n]), n == min(clusters[n]))
        for n in shingle_sets
    )


def generate_varied_texts():
    texts = [
        None,
        "",
        " \t",
        "one",
        "ONE",
        "one two",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "x " * 500,
        "x",
    ]
    for seed, n_words in enumerate([12, 30, 60, 150, 400]):
        base_text = generate_text(seed, n_words)
        texts += [
            replace_random_words(base_text, 100 * seed + n, n * n_words // 200)
            for n in range(10)
        ]
    # A transitive chain with dissimilar endpoints, and pairs right at the similarity threshold.
    words = generate_text(10, 200).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 100, 9)]
    words = generate_text(11, 200).split()
    texts += [" ".join(words[:length]) for length in (7, 8, 83, 103, 129)]
    # Pages that are mostly boilerplate, two of which are near duplicates.
    texts += [f"{generate_text(12, 80)} {generate_text(20 + n, 25)}" for n in range(12)]
    return [*texts, replace_random_words(texts[-1], 1, 1)]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilaritySettings(4),
        SimilaritySettings(4, block_docs=3),
        SimilaritySettings(5, 60, block_bytes=2000),
    ],
    ids=["whole", "few documents per block", "few bytes per block"],
)
def test_clusters_match_brute_force_baseline(spark, similarity):
    rows = [
        ((n * 37) % 101 - 50, text) for n, text in enumerate(generate_varied_texts())
    ]
    actual = find_near_duplicates(documents(spark, rows), similarity).drop("key")
    assert collect_sorted_rows(actual) == brute_force_near_duplicates(rows, similarity)


def test_sparse_cluster_spanning_many_blocks_stays_connected(spark):
    rng = random.Random(0)
    settings = SimilaritySettings(4, block_docs=2)
    rows = []
    for doc_id in range(150):
        words = generate_text(0, 90).split()
        for _ in range(rng.randint(2, 4)):
            index = 9 * rng.randrange(9)
            words[index : index + rng.randrange(3)] = rng.choices(
                "ab", k=rng.randrange(3)
            )
        rows.append((doc_id, " ".join(words)))
    expected = brute_force_near_duplicates(rows, settings)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 130
    assert (
        collect_sorted_rows(
            find_near_duplicates(documents(spark, rows), settings).drop("key")
        )
        == expected
    )


def test_keeps_one_row_per_cluster_regardless_of_id_and_length(spark):
    long_text = generate_text(1, 100_000)
    short_text = generate_text(2, 50)
    rows = [
        *(
            (5, long_text),
            (4, replace_random_words(long_text, 1, 500)),
            (3, long_text[: len(long_text) // 2] + generate_text(3, 50_000)),
        ),
        *(
            (6, short_text),
            (6, short_text),
            (None, short_text),
            (None, "nameless"),
            (7, None),
            (8, None),
        ),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [row[0] for row in collect_sorted_rows(deduplicated)] == [
        None,
        3,
        4,
        6,
        7,
        8,
    ]


def test_register_encodes_leading_zero_count_and_mantissa():
    min_hash = int("00000011" + "0001" + "1010000001" + "1" * 42, 2)
    registers = hyperminhash.sketch(
        np.array([min_hash, min_hash + (1 << 54)], np.uint64)
    )
    assert registers[3] == 0b00011_1010000001
    assert set(np.delete(registers, 3)) == {registers[3] | hyperminhash.BORROWED}


def build_sketches(hash_sets):
    registers = np.stack([hyperminhash.sketch(np.sort(hashes)) for hashes in hash_sets])
    return (
        hyperminhash.Sketches(
            registers, np.array([len(hashes) for hashes in hash_sets])
        ),
        registers,
    )


@pytest.mark.parametrize("union", [10, 200, 20_000])
def test_jaccard_estimates_are_unbiased(union):
    hash_sets = np.random.default_rng(0).integers(0, 1 << 64, (100, union), np.uint64)
    sketches, _ = build_sketches(
        [
            subset
            for hashes in hash_sets
            for subset in (hashes, hashes[: union * 4 // 5])
        ]
    )
    estimates = [sketches.jaccard(n, np.array([n + 1]))[0] for n in range(0, 200, 2)]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)


def test_expected_collisions_match_observed_for_disjoint_sets():
    hash_sets = np.random.default_rng(0).integers(0, 1 << 64, (300, 3000), np.uint64)
    sketches, registers = build_sketches(hash_sets)
    collisions = [np.count_nonzero(a == b) for a, b in combinations(registers, 2)]
    (expected,) = sketches.expected_collisions(0, np.array([1]))
    assert np.mean(collisions) == pytest.approx(expected, rel=0.1)


def test_hashed_and_integer_encoded_shingles_match_python_sets():
    texts = [text for text in generate_varied_texts() if shingles(text, 4)]
    reference_sets = [shingles(t, 4) for t in texts]
    encoded_sets = ShingleSets([t.encode() for t in texts], 4)
    assert [len(shingle_hashes(t.encode(), 4)) for t in texts] == list(
        map(len, reference_sets)
    )
    for index, doc_shingles in enumerate(reference_sets):
        assert list(encoded_sets.shared(index, np.arange(len(texts)))) == [
            len(doc_shingles & s) for s in reference_sets
        ]
