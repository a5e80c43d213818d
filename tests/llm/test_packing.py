"""Tests for tokenization and sequence packing."""

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, generate_text
from tests.samples import make_dataframe
from tests.support import sort_rows, collect_sorted_rows
from veilframe.llm import tokens
from veilframe.llm.packing import (
    best_fit_decreasing,
    fill_sequences,
    lower_bound,
    pack_documents,
    pack_pieces,
)
from veilframe.llm.tokens import SequenceFormat, CachingWordEncoder, tokenize_pieces


def definition(filename=SequenceFormat.tokenizer):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR isn't set")
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


def validate_and_group_sequences(placements, capacity):
    """Group pieces by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(placements.collect(), key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for pieces in sequences.values():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    return sequences


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_KNOWN_WORDS", 3000)
    rng = random.Random(0)
    fragments = [*"    \n\n\t\r\0\x1c\x85\xa0\u1680\u2003\u3000'.,-12éß語😀", *"àíÿ×жЀ"]
    fragments += ["the", "s", "ll", "'re", "I"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4000)]
    texts += ["a <|endoftext|> b", "x" * 500, "", ""]
    encoder = CachingWordEncoder(definition(name))
    tokenizer = Tokenizer.from_str(definition(name))
    for start, end in [(0, 2000), (1000, len(texts)), (len(texts) - 2, len(texts))]:
        actual = encoder.encode(pa.array(texts)[start:end])
        expected = tokenizer.encode_batch(texts[start:end], add_special_tokens=False)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == [
            e.ids for e in expected
        ]


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(n, generate_text(n, n * 7)) for n in range(60)]
    rows += [
        (60, " a" * 1023),
        (61, " a" * 1024),
        (62, " a" * 2047),
        (63, generate_text(0, 50_000)),
    ]
    rows += [
        (64, None),
        (None, "nameless"),
        (65, "twice"),
        (65, "twice"),
        (65, "other"),
    ]
    tokenizer = Tokenizer.from_str(definition())
    expected = []
    bytes_by_crc32 = {}
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(token_ids), 0, -1024)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            piece_bytes = np.array(token_ids[start:end], "<u4").tobytes()
            expected.append(
                (doc_id, piece_index, start, end - start, zlib.crc32(piece_bytes))
            )
            bytes_by_crc32[zlib.crc32(piece_bytes)] = piece_bytes

    docs = documents(spark, rows)
    placements = pack_documents(docs).placements
    assert collect_sorted_rows(placements.drop("sequence_id", "offset")) == sort_rows(
        expected
    )
    sequences = fill_sequences(placements, tokenize_pieces(docs)).collect()
    assert {row.sequence_id: row.ids for row in sequences} == {
        sequence_id: b"".join(bytes_by_crc32[piece.ids_crc32] for piece in pieces)
        for sequence_id, pieces in validate_and_group_sequences(
            placements, 1024
        ).items()
    }


def brute_force_min_sequences(lengths, capacity):
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted([*bin_loads[:n], load + length, *bin_loads[n + 1 :]]))
            for bin_loads in packings
            for n, load in enumerate([*bin_loads, 0])
            if load + length <= capacity
        }
    return min(map(len, packings))


@given(st.data(), st.integers(1, 30))
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_optimum_is_between_lower_bound_and_best_fit(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=9))
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + length)
    bin_ids, _ = best_fit_decreasing(np.array(lengths), capacity)
    assert sorted(filter(None, np.bincount(bin_ids, lengths))) == sorted(bin_loads)
    bound = lower_bound(np.array(lengths), capacity)
    assert (
        sum(lengths) / capacity
        <= bound
        <= brute_force_min_sequences(lengths, capacity)
        <= len(bin_loads)
    )


@pytest.mark.parametrize(
    ("lengths", "bound"), [([51] * 10, 10), ([34] * 10, 5), ([80, 30] * 6, 8)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bound):
    assert lower_bound(np.array(lengths), 100) == bound


def test_repacking_partitions_with_optimality_gap_reduces_sequence_count(spark):
    lengths = np.random.default_rng(0).integers(20, 46, 3000).tolist()
    pieces = make_dataframe(spark, enumerate(lengths), "row bigint, length bigint")
    single_pass, repacked = (
        pack_pieces(pieces, 100, 30, max_exchanges) for max_exchanges in (0, 3)
    )
    assert len(validate_and_group_sequences(repacked.placements, 100)) < len(
        validate_and_group_sequences(single_pass.placements, 100)
    )
    assert collect_sorted_rows(repacked.placements.select("row", "length")) == list(
        enumerate(lengths)
    )
    certificates = repacked.certificates.collect()
    assert max(row.round for row in certificates) > 0
    assert all(row.lower_bound <= row.n_sequences for row in certificates)


def test_provably_optimal_partitions_are_not_repacked(spark):
    packing = pack_pieces(
        make_dataframe(spark, [(60, -1)] * 90, "length int, offset int"), 100, 10
    )
    assert len(validate_and_group_sequences(packing.placements, 100)) == 90
    optimality_gaps = packing.certificates.selectExpr(
        "round", "n_sequences - lower_bound"
    ).distinct()
    assert collect_sorted_rows(optimality_gaps) == [(0, 0)]


@pytest.mark.parametrize("length", [None, 0, 101])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="from 1 to 100"):
        pack_pieces(make_dataframe(spark, [(5,), (length,)], "length int"), 100)
