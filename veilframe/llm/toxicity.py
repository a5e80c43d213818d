"""Detect toxic spans and score documents with a linear-chain conditional random field (CRF).

The CRF trains on token labels. When only document labels are available, token labels are inferred:
a small set of words and stems (cues) that predict toxic documents are INSIDE, other words found in
clean documents are OUTSIDE, and the rest are UNKNOWN. A document's score is calibrated from the
maximum sum of marginals over a sliding window, so long clean text neither dilutes a toxic paragraph
nor accumulates into a false positive. Scoring reads full texts and needs no shuffle.
"""

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from veilframe.llm import crf
from veilframe.llm.documents import split_text_batch
from veilframe.llm.fitting import Calibration, fit_calibration
from veilframe.llm.rolling import HASH_BASE, RangeHasher
from veilframe.llm.sampling import balanced_sample
from veilframe.llm.shingles import shingle_hashes
from veilframe.workspace import materialize

FEATURE_BITS = 19
STEM_LENGTHS = (4, 5, 6, 7)
PASSAGE_WORDS = 200

# Minimum number of toxic documents containing a cue, and minimum share of its matches in them.
MIN_CUE_DOCS = 2
MIN_CUE_PRECISION = 0.85

# Approximate gain from a random word in a document already covered by a few true cues.
CHANCE_GAIN = 0.2

SLICE_BYTES = 512 << 10
TRAINING_BATCH_BYTES = 48 << 10

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])


class Tokens(NamedTuple):
    """A batch of texts as one token sequence. Offsets are in code points, relative to each text."""

    chain: crf.TokenSequence
    text_no: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def by_text(self) -> list[np.ndarray]:
        """Return one array per text with the (start, end) offsets of its words."""
        offsets = np.stack([self.starts, self.ends], axis=1).astype(np.int32)
        return [
            rows[1:]
            for rows in np.split(offsets, np.flatnonzero(self.chain.is_break)[1:])
        ]


class Featuriser:
    """Tokenizes texts and builds hashed word, stem and bigram (previous word) features."""

    def __init__(self) -> None:
        self._hasher = RangeHasher()
        # Lookup table for the Basic Multilingual Plane. Surrogates aren't valid characters, and
        # higher code points are clipped to the last entry.
        chars = pa.array(
            [" " if 0xD800 <= code < 0xE000 else chr(code) for code in range(1 << 16)]
        )
        self._in_word = np.array(pc.match_substring_regex(chars, r"[\pL\pM\pN]"))

    def tokens(self, texts: pa.Array) -> Tokens:
        # Prefix each text with a sentinel word to mark its boundary. utf8_lower preserves offsets.
        prefixed = [
            f" 0 {text}" for text in pc.utf8_lower(texts.fill_null("")).to_pylist()
        ]
        code_points = np.frombuffer(
            ("".join(prefixed) + " ").encode("utf-32-le"), "<u4"
        )
        in_word = self._in_word.take(code_points, mode="clip")
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        text_starts = np.cumsum([0, *map(len, prefixed)])[:-1]
        is_break = np.zeros(len(starts), bool)
        is_break[np.searchsorted(starts, text_starts + 1)] = True

        hasher = self._hasher.load(code_points)
        words = hasher.ranges(starts, ends)
        stems = [
            hasher.ranges(starts, np.minimum(starts + n, ends)) for n in STEM_LENGTHS
        ]
        hashes = np.stack([words, *stems, words + (np.roll(words, 1) >> np.uint64(7))])
        hashes *= np.cumprod(np.full((len(hashes), 1), HASH_BASE, np.uint64), axis=0)
        features = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
        text_no = np.cumsum(is_break) - 1
        shift = text_starts[text_no] + len(" 0 ")
        return Tokens(
            crf.TokenSequence(features, is_break), text_no, starts - shift, ends - shift
        )


@dataclass(frozen=True)
class ToxicityModel:
    tagger: crf.Crf
    calibration: Calibration

    def predict(self, texts: pa.Array, featuriser: Featuriser) -> pa.StructArray:
        """Return the toxicity ``score`` and toxic ``spans`` of each text."""
        tokens = featuriser.tokens(texts)
        marginals = self.tagger.marginals(tokens.chain)
        edges = np.flatnonzero(np.diff(marginals >= 0.5, prepend=False, append=False))
        first_idx, last_idx = edges[::2], edges[1::2] - 1
        spans = pa.StructArray.from_arrays(
            [tokens.starts[first_idx], tokens.ends[last_idx]], type=_SPAN_TYPE
        )
        offsets = np.searchsorted(tokens.text_no[first_idx], np.arange(len(texts) + 1))
        spans_by_text = pa.ListArray.from_arrays(offsets.astype(np.int32), spans)
        scores = self.calibration(_max_passage_scores(tokens, marginals))
        return pa.StructArray.from_arrays([scores, spans_by_text], ["score", "spans"])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    spans_col: str | None = None,
    max_docs: int = 2400,
    max_doc_chars: int = 12_000,
) -> ToxicityModel:
    """Train on at most ``max_docs`` labelled documents of at most ``max_doc_chars`` characters.

    ``labels`` must have ``doc_id`` and ``toxic`` columns. ``spans_col`` optionally names an array
    column of (``start``, ``end``) structs in it, which supplies token labels where non-null. Rows
    with a null id, label or text are ignored. Exact and near duplicates are removed within each
    label. If there are no toxic examples, the model scores everything 0.
    """
    labelled_spans = col(spans_col) if spans_col else lit(None)
    labels = labels.filter(col("doc_id").isNotNull()).select(
        "doc_id",
        col("toxic").cast("boolean"),
        labelled_spans.cast("array<struct<start: bigint, end: bigint>>").alias("spans"),
    )
    sample_key = xxhash64("doc_id")
    sampled_labels = materialize(
        balanced_sample(labels.distinct(), "toxic", sample_key, max_docs)
    )
    df = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    df = (
        df.filter(F.length("text") <= max_doc_chars)
        .orderBy(sample_key, "text")
        .limit(max_docs)
    )
    # Deduplicate by MinHash: texts with the same minimum shingle hash are likely duplicates.
    examples = {
        (row.toxic, *shingle_hashes(row.text.encode(), 4)[:1]): row
        for row in df.collect()
    }.values()
    return fit_examples(
        *([row[name] for row in examples] for name in ("text", "toxic", "spans"))
    )


def predict_toxicity(text: Column, model: ToxicityModel) -> Column:
    """Return a struct column with the text's toxicity ``score`` (0 to 1) and toxic ``spans``.

    Spans cover consecutive words with a toxicity probability of at least 0.5, as code point offsets
    from ``start`` (inclusive) to ``end`` (exclusive). Null text is treated as empty and gets the
    lowest score. Each text is scored in full, independently of all other rows and columns.
    """

    @arrow_udf("score double, spans array<struct<start: bigint, end: bigint>>")
    def score(texts: pa.Array) -> pa.Array:
        featuriser = Featuriser()
        preds = [
            model.predict(batch, featuriser)
            for batch in split_text_batch(texts, SLICE_BYTES)
        ]
        return pa.concat_arrays(preds)

    return score(text.cast("string"))


def fit_examples(
    texts: Sequence[str],
    toxic: Sequence[bool],
    spans: Sequence[Sequence[tuple[int, int]] | None],
) -> ToxicityModel:
    """Train on in-memory texts, each with a document label and optional toxic spans."""
    if not any(toxic):
        return ToxicityModel(
            crf.train([], 1 << FEATURE_BITS), Calibration(0, -math.inf)
        )
    featuriser = Featuriser()
    array = pa.array(texts, pa.string())
    batches = [
        featuriser.tokens(batch)
        for batch in split_text_batch(array, TRAINING_BATCH_BYTES)
    ]
    word_offsets = [offsets for tokens in batches for offsets in tokens.by_text()]
    interned: dict[str, str] = {}
    words = [
        [
            interned.setdefault(word := text[start:end], word)
            for start, end in offsets.tolist()
        ]
        for text, offsets in zip(pc.utf8_lower(array).to_pylist(), word_offsets)
    ]
    inferred_labels = infer_word_labels(words, toxic)
    labels = []
    for doc_words, offsets, doc_spans, is_toxic in zip(
        words, word_offsets, spans, toxic
    ):
        token_labels = np.full(len(doc_words) + 1, crf.OUTSIDE, np.int8)
        if doc_spans is None and is_toxic:
            token_labels[1:] = [inferred_labels[word] for word in doc_words]
        for start, end in doc_spans or ():
            token_labels[1:][
                (offsets[:, 0] < end) & (offsets[:, 1] > start)
            ] = crf.INSIDE
        labels.append(token_labels)
    batch_labels = np.split(
        np.concatenate(labels), np.cumsum([len(t.starts) for t in batches])
    )
    tagger = crf.train(
        [(t.chain, y) for t, y in zip(batches, batch_labels)], 1 << FEATURE_BITS
    )
    scores = np.concatenate(
        [_max_passage_scores(t, tagger.marginals(t.chain)) for t in batches]
    )
    return ToxicityModel(tagger, fit_calibration(scores, np.array(toxic)))


def infer_word_labels(
    words: Sequence[Sequence[str]], toxic: Sequence[bool]
) -> dict[str, int]:
    """Infer a token label for each word in the toxic documents using only document labels.

    Cues are selected greedily by their marginal gain in coverage of the toxic documents. The n-th
    matching word in a document contributes about 1 / n, so words that merely co-occur with toxic
    ones, as in heavily duplicated text, are not selected.
    """
    clean_doc_freq: Counter[str] = Counter()
    toxic_docs: dict[str, list[int]] = defaultdict(list)
    for doc_idx, (doc_words, is_toxic) in enumerate(zip(words, toxic)):
        if is_toxic:
            for word in set(doc_words):
                toxic_docs[word].append(doc_idx)
        else:
            clean_doc_freq.update(set(doc_words))

    def get_cues(word: str) -> list[str]:
        return [
            word + " ",
            *(word[:length] for length in STEM_LENGTHS if length <= len(word)),
        ]

    cue_words: dict[str, list[str]] = defaultdict(list)
    for word in toxic_docs:
        for cue in get_cues(word):
            cue_words[cue].append(word)
    false_positives: Counter[str] = Counter()
    for word, count in clean_doc_freq.items():
        for cue in get_cues(word):
            false_positives[cue] += count

    # Correct precision for class imbalance by giving clean and toxic text equal total weight.
    clean_weight = sum(map(len, toxic_docs.values())) / max(clean_doc_freq.total(), 1)
    coverage = np.ones(len(words))
    labels = {
        word: crf.OUTSIDE if word in clean_doc_freq else crf.UNKNOWN
        for word in toxic_docs
    }

    def get_new_hits(cue: str) -> list[int]:
        return [
            i
            for word in cue_words[cue]
            if labels[word] != crf.INSIDE
            for i in toxic_docs[word]
        ]

    def gain(cue: str) -> float:
        hits = get_new_hits(cue)
        if len(hits) < MIN_CUE_PRECISION * (
            len(hits) + clean_weight * false_positives[cue]
        ):
            return 0.0
        hits_per_doc = Counter(hits)
        total_gain = sum(
            math.log1p(count / coverage[i]) for i, count in hits_per_doc.items()
        )
        return total_gain if len(hits_per_doc) >= MIN_CUE_DOCS else 0.0

    # Correct for multiple comparisons: among all candidate cues, one is expected to match this many
    # toxic documents and no clean ones purely by chance.
    chance_hits = math.log(len(cue_words) + 2) / math.log1p(
        1 / min(max(clean_weight, 0.01), 1)
    )
    min_gain = chance_hits * CHANCE_GAIN
    # Lazy greedy selection: gains never increase, so a cue still on top after rescoring is best.
    heap = sorted(
        (-score, -len(cue), cue)
        for cue in cue_words
        if (score := gain(cue)) >= min_gain
    )
    while heap:
        _, tiebreaker, cue = heapq.heappop(heap)
        if (score := gain(cue)) < min_gain:
            continue
        if heap and (-score, tiebreaker, cue) > heap[0]:
            heapq.heappush(heap, (-score, tiebreaker, cue))
            continue
        np.add.at(coverage, get_new_hits(cue), 1)
        labels.update(dict.fromkeys(cue_words[cue], crf.INSIDE))
    return labels


def _max_passage_scores(tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
    """Return each text's maximum expected toxic word count per passage, squashed to [0, 1]."""
    breaks = np.flatnonzero(tokens.chain.is_break)
    prefix_sums = np.cumsum(marginals)
    window_starts = np.maximum(
        np.arange(len(marginals)) - PASSAGE_WORDS, breaks[tokens.text_no]
    )
    # Round off floating-point error that depends on the text's position in the batch.
    max_sums = np.maximum.reduceat(
        prefix_sums - prefix_sums[window_starts], breaks
    ).round(6)
    return 1 - np.exp(-max_sums / 2)
