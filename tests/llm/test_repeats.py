"""Tests for maximal repeat detection and removal, checked against brute-force substring counts."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, replace_random_words, generate_text
from tests.support import sort_rows
from veilframe.llm import repeats
from veilframe.llm.repeat_groups import find_repeat_groups
from veilframe.llm.repeats import RepeatSettings, split_into_segments, remove_repeats
from veilframe.llm.rolling import RangeHasher
from veilframe.llm.suffix_array import find_maximal_repeats

BYTE_STRINGS_STRATEGY = st.lists(
    st.tuples(st.text("ab\0", max_size=14).map(str.encode), st.integers(1, 2))
)


@given(BYTE_STRINGS_STRATEGY, st.integers(1, 4))
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_find_maximal_repeats_matches_brute_force(weighted_strings, min_length):
    strings = [string for string, _ in weighted_strings]
    copy_counts = [count for _, count in weighted_strings]
    positions_by_substring = defaultdict(list)
    for string_index, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + min_length, len(string) + 1):
                positions_by_substring[string[start:end]].append((string_index, start))
    expected = {}
    for content, positions in positions_by_substring.items():
        preceding_bytes = {strings[n][:start][-1:] for n, start in positions}
        following_bytes = {
            strings[n][start + len(content) :][:1] for n, start in positions
        }
        total = sum(copy_counts[n] for n, _ in positions)
        if total > 1 and all(
            len(context) > 1 or b"" in context
            for context in (preceding_bytes, following_bytes)
        ):
            expected[content] = (total, positions)

    actual = list(find_maximal_repeats(strings, copy_counts, min_length, RangeHasher()))
    assert len(actual) == len(expected)
    assert {r.content: (r.n_occurrences, sorted(r.places)) for r in actual} == expected
    longest_by_position = {
        p: content
        for content in sorted(expected, key=len)
        for p in positions_by_substring[content]
    }
    assert sorted((p, r.content) for r in actual for p in r.own_places) == sorted(
        longest_by_position.items()
    )


def test_segments_are_independent_of_block_size(monkeypatch):
    data = (generate_text(1, 300) + "ab" * 200 + generate_text(2, 300)).encode()
    expected = [
        list(values) for values in split_into_segments(data, 40, 13, RangeHasher())
    ]
    monkeypatch.setattr(repeats, "BLOCK_WINDOWS", 37)
    assert [
        list(values) for values in split_into_segments(data, 40, 13, RangeHasher())
    ] == expected
    assert max(end - start for start, end, _ in zip(*expected)) < 80


def brute_force_byte_repeats(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        d[i : i + length] for _, d in texts for i in range(len(d) - length + 1)
    )
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), [
            (span[0], span[-1] + 1) for span in spans
        ], retained_bytes


def assert_matches_brute_force(spark, rows, repeat_settings):
    actual = remove_repeats(documents(spark, rows), repeat_settings).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept))
        for r in actual
    ]
    assert sort_rows(actual) == sort_rows(
        brute_force_byte_repeats(rows, repeat_settings.min_length)
    )


def test_remove_repeats_handles_length_boundaries_and_edge_cases(spark):
    at_threshold, below_threshold, split_text, intra_doc = (
        generate_text(seed, 100) for seed in range(4)
    )
    rows = [
        *((1, f"<{at_threshold[:400]}>"), (2, f"[{at_threshold[:400]}]")),
        *((3, f"<{below_threshold[:399]}>"), (4, f"[{below_threshold[:399]}]")),
        *((5, split_text[:300]), (6, split_text[300:]), (7, split_text)),
        *(
            (8, f"{intra_doc}|{generate_text(4, 40_000)}/{intra_doc}"),
            (9, "z" * 400),
            (10, "y" * 401),
        ),
        # These removed spans end in the middle of a two-byte UTF-8 character.
        *((11, generate_text(5, 80) + "é!"), (12, generate_text(5, 80) + "è?")),
        *(
            (13, generate_text(6, 80)),
            (13, generate_text(6, 80)),
            (13, generate_text(7, 80)),
        ),
        *((None, "abc" * 3000), (14, None), (15, "")),
    ]
    assert_matches_brute_force(spark, rows, RepeatSettings())


@pytest.mark.parametrize("max_anchor_segments", [2048, 2])
def test_skewed_anchor_refinement_matches_brute_force(spark, max_anchor_segments):
    rng = random.Random(0)
    base = generate_text(1, 60)
    passage = generate_text(2, 12)
    texts = [replace_random_words(base, seed, seed % 9) for seed in range(25)]
    texts += [
        f"{generate_text(seed, 8)}{passage}{generate_text(-seed, 8)}"
        for seed in range(10, 30)
    ]
    texts += [
        "".join(rng.choices(["abababab", "aaaaaaaaa", "c"], k=25)) for _ in range(15)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), RepeatSettings(36, max_anchor_segments)
    )


def brute_force_word_repeats(rows, length):
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    counts = Counter(
        w[i : i + length] for w in texts for i in range(len(w) - length + 1)
    )
    for words in texts:
        starts = (
            i
            for i in range(len(words) - length + 1)
            if counts[words[i : i + length]] > 1
        )
        covered = {
            position for start in starts for position in range(start, start + length)
        }
        spans = [
            list(span)
            for is_repeated, span in groupby(range(len(words)), covered.__contains__)
            if is_repeated
        ]
        yield [(span[0], span[-1] + 1) for span in spans]


@pytest.mark.parametrize("max_anchor_segments", [2048, 2])
def test_repeated_word_spans_are_exact_and_do_not_affect_removal(
    spark, max_anchor_segments
):
    rng = random.Random(0)
    base = generate_text(1, 80, "abcdéß")
    at_threshold = generate_text(2, 12)
    below_threshold = generate_text(3, 11)
    intra_doc = generate_text(4, 15)
    cased = generate_text(5, 12)
    texts = [
        f"a {at_threshold} b",
        " " + at_threshold.replace(" ", "\r\n\t"),
        f"x{at_threshold}",
        None,
        "",
        " \n",
    ]
    texts += [
        f"c {below_threshold} d",
        f"e {below_threshold} f",
        f"{intra_doc} g {intra_doc}",
        cased,
        cased.upper(),
    ]
    texts += [
        "z " * 12,
        "y " * 13,
        "w" * 500,
        *(replace_random_words(base, n, n % 9) for n in range(25)),
    ]
    texts += [
        " ".join(rng.choices(["a b a b a", "a a a a", "c"], k=12)) for _ in range(15)
    ]
    rows = [
        *enumerate(texts),
        (0, generate_text(6, 20)),
        (0, generate_text(6, 20)),
        (None, at_threshold),
        (None, "h"),
    ]
    repeat_settings = RepeatSettings(max_anchor_segments=max_anchor_segments)
    actual = [
        (
            r.doc_id,
            r.n_bytes,
            [*map(tuple, r.removed)],
            r.kept,
            [*map(tuple, r.repeated_words)],
        )
        for r in remove_repeats(
            documents(spark, rows), repeat_settings, report_words=12
        ).collect()
    ]
    expected = zip(
        brute_force_byte_repeats(rows, repeat_settings.min_length),
        brute_force_word_repeats(rows, 12),
    )
    assert sort_rows(actual) == sort_rows(
        (*byte_result, word_spans) for byte_result, word_spans in expected
    )


def test_repeat_groups_list_full_passages_with_all_occurrences(spark):
    long_text = generate_text(1, 900)[:5000]
    short_text = generate_text(2, 100)[:450]
    rows = [
        (1, f"1{long_text}2{short_text}3"),
        (2, f"44{long_text}"),
        (3, f"{long_text}5"),
        (4, f"6{short_text}7{short_text}"),
    ]
    rows += [(5, f"8{long_text[1000:3000]}9"), (6, None)]
    groups = defaultdict(list)
    for row in find_repeat_groups(documents(spark, rows)).collect():
        groups[row.length, row.n_occurrences, row.group_id].append(
            (row.doc_id, row.start)
        )
    assert sorted(
        (*group[:2], sorted(positions)) for group, positions in groups.items()
    ) == [
        (450, 3, [(1, 5002), (4, 1), (4, 452)]),
        (2000, 4, [(1, 1001), (2, 1002), (3, 1000), (5, 1)]),
        (5000, 3, [(1, 1), (2, 2), (3, 0)]),
    ]


def test_repeat_groups_of_near_duplicates_are_maximal_complete_and_cover_all_repeats(
    spark,
):
    base = generate_text(1, 80, "abcdéß")
    texts = [replace_random_words(base, seed, seed % 5).encode() for seed in range(12)]
    rows = [(doc_id, data.decode()) for doc_id, data in enumerate(texts)]
    groups, covered = defaultdict(list), set()
    groups_df = find_repeat_groups(
        documents(spark, rows), RepeatSettings(36, max_anchor_segments=2)
    )
    for _, length, _, n, start in groups_df.collect():
        groups[texts[n][start : start + length]].append((n, start))
        covered.update((n, position) for position in range(start, start + length))
    maximal_repeats = find_maximal_repeats(texts, [1] * len(texts), 36, RangeHasher())
    expected = {repeat.content: sorted(repeat.places) for repeat in maximal_repeats}
    assert all(
        expected[content] == sorted(positions) for content, positions in groups.items()
    )
    spans = (
        (n, span)
        for n, _, removed, _ in brute_force_byte_repeats(rows, 36)
        for span in removed
    )
    assert covered == {(n, position) for n, span in spans for position in range(*span)}


def test_removes_both_copies_of_very_long_text(spark):
    long_text = random.Random(0).randbytes(3_000_000).hex()
    actual = remove_repeats(
        documents(spark, [(1, f"<{long_text}>"), (2, long_text)])
    ).collect()
    assert sorted((row.doc_id, bytes(row.kept)) for row in actual) == [
        (1, b"<>"),
        (2, b""),
    ]
