"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import re
import string
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from veilframe.llm.documents import select_keyed_texts, split_text_batch

TOKEN_ID = np.dtype("<u4")

SLICE_BYTES = 1 << 20

# Entry count and word length limits for each worker's token id cache (about 25 MB).
MAX_KNOWN_WORDS = 150_000
MAX_CACHED_WORD_BYTES = 32

# Latin and Cyrillic letters with an optional leading space.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+")

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class SequenceFormat:
    """Settings for sequences of ``capacity`` tokens, with ``end_id`` terminating each document.

    The tokenizer JSON file is loaded from ``folder``, which defaults to the TOKENIZER_DIR
    environment variable. It is read on the driver, so executors don't need a copy.
    """

    capacity: int = 1024
    end_id: int = 2
    tokenizer: str = "byte_bpe_50k.json"
    folder: str | None = None


def tokenize_pieces(
    docs: DataFrame, seq_format: SequenceFormat = SequenceFormat()
) -> DataFrame:
    """Tokenize each document, append the end token and split it into sequence-length pieces.

    Only a document's first piece may be shorter. Returns ``doc_id``, ``piece`` (zero-based),
    ``start`` (token offset), ``length`` and ``ids`` (packed little-endian uint32). Null or empty
    text produces only the end token. All rows are processed, including duplicates and null ids.
    Other columns are ignored. Texts are never truncated, and empty input returns no rows.
    """
    path = Path(seq_format.folder or os.environ["TOKENIZER_DIR"], seq_format.tokenizer)
    definition = path.read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, so an encoder cached in this dict is reused too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    end_token = np.array([seq_format.end_id], TOKEN_ID).tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = CachingWordEncoder(state["definition"])
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in split_text_batch(batch["text"], SLICE_BYTES):
                pieces = [
                    (doc_id, *piece)
                    for ids, doc_id in zip(state["encoder"].encode(texts), doc_ids)
                    for piece in _split_token_ids(ids + end_token, seq_format.capacity)
                ]
                yield pa.record_batch(list(zip(*pieces)), schema=_PIECES_SCHEMA)
            pa.default_memory_pool().release_unused()

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return (
        select_keyed_texts(docs).select("doc_id", "text").mapInArrow(tokenize, schema)
    )


class CachingWordEncoder:
    """Tokenizer wrapper that caches the token ids of each distinct word.

    A byte-level BPE tokenizer never merges across the start of a space that precedes a word,
    either end of a line break that precedes a word, or from an ASCII letter into an ASCII
    non-letter. Texts are split at these boundaries and the parts are looked up in the cache.
    Splitting is skipped for other tokenizer types and for texts that contain an added token.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._can_cut = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = [token.content for token in added_tokens]
        self._known: dict[bytes, bytes] = {}
        self._model = self._tokenizer.model
        # A byte-level vocabulary maps non-printable bytes to code points starting at U+0100.
        remapped = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
        self._spellings = [
            256 + remapped.index(b) if b in remapped else b for b in range(256)
        ]
        byte_values = np.arange(256)
        self._is_letter = np.isin(byte_values, list(string.ascii_letters.encode()))
        # Non-ASCII whitespace starts with one of these four UTF-8 lead bytes.
        self._starts_word = (byte_values > 0x20) & ~np.isin(
            byte_values, [0xC2, 0xE1, 0xE2, 0xE3]
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text. ``texts`` must not contain nulls."""
        offsets, data = _get_offsets_and_data(texts)
        splits = self._cuts(texts, offsets, data)
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ).dictionary_encode()
        id_offsets, ids = _get_offsets_and_data(
            self._look_up(words.dictionary).take(words.indices)
        )
        bounds = id_offsets[np.searchsorted(splits, offsets)]
        return [ids[start:end].tobytes() for start, end in zip(bounds, bounds[1:])]

    def _cuts(
        self, texts: pa.Array, offsets: np.ndarray, data: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._can_cut and len(data):
            is_boundary[offsets] = True
            starts_word = self._starts_word.take(data[1:]) & ~is_boundary[1:-1]
            is_letter = self._is_letter.take(data)
            is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            ends_line = (data[:-1] == 0x0A) & starts_word
            is_boundary[:-2] |= (data[:-1] == 0x20) & starts_word | ends_line
            is_boundary[1:-1] |= ends_line
            for token in self._added_tokens:
                for row in np.flatnonzero(pc.match_substring(texts, token)):
                    is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > MAX_KNOWN_WORDS:
            # Evict the newest entries, since common words tend to be cached first.
            for _ in range(len(self._known) - MAX_KNOWN_WORDS * 3 // 4):
                self._known.popitem()
        cache_get = self._known.get
        return pa.array(
            [cache_get(word) or self._learn(word) for word in words], pa.large_binary()
        )

    def _learn(self, word: bytes) -> bytes:
        text = word.decode()
        if self._can_cut and _PLAIN_WORD.fullmatch(text):
            # Fast path: the pre-tokenizer wouldn't split this word, so call the model directly.
            byte_level_text = word.decode("latin-1").translate(self._spellings)
            token_ids = [token.id for token in self._model.tokenize(byte_level_text)]
        else:
            token_ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        if len(word) <= MAX_CACHED_WORD_BYTES:
            self._known[word] = packed_ids
        return packed_ids


def _get_offsets_and_data(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based value offsets, including the end offset, and the underlying bytes."""
    values = values.cast(pa.large_binary())
    _, offset_buf, data = values.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def _split_token_ids(
    ids: bytes, capacity: int
) -> Iterator[tuple[int, int, int, bytes]]:
    item_size = TOKEN_ID.itemsize
    n_tokens = len(ids) // item_size
    for piece, end in enumerate(
        range((n_tokens - 1) % capacity + 1, n_tokens + 1, capacity)
    ):
        start = max(end - capacity, 0)
        yield piece, start, end - start, ids[start * item_size : end * item_size]
