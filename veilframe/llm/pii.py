"""PII detection and redaction using gradient boosting over candidate spans.

High-recall generators produce overlapping candidate spans (``pii_candidates``). Boosted trees score
each one on format and context features. Scores are calibrated on a holdout set, and each PII kind
uses the lowest threshold that reaches the target precision on that set. Overlaps between accepted
spans are resolved by highest probability. Strict rule matches are redacted regardless of the model
score. The scan processes full texts and requires no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, length, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from veilframe.llm import boosting
from veilframe.llm.fitting import Calibration, fit_calibration
from veilframe.llm.pii_candidates import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    features,
    find_strict_spans,
)
from veilframe.llm.pii_examples import generate_synthetic_examples

# Maximum number of candidates scored per batch, regardless of how many a text contains.
CANDIDATE_BATCH_SIZE = 2048

_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "probability": pa.float64(),
            "is_strict": pa.bool_(),
        }
    )
)

TrainingExample = tuple[str, Sequence[Span]]


@dataclass(frozen=True)
class PiiModel:
    trees: boosting.BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    def find(self, text: str) -> list[tuple[str, int, int, float, bool]]:
        """Return PII spans with their probability and strict flag, sorted by kind and start."""
        findings = [(*span, 1.0, True) for span in find_strict_spans(text)]
        is_strict, is_covered = np.zeros((2, len(text)), bool)
        for _, start, end, *_ in findings:
            is_strict[start:end] = True
        for (kind, start, end), probability in sorted(
            self._accepted(text), key=_span_priority
        ):
            if not is_covered[start:end].any():
                is_covered[start:end] = True
                # A strict rule may match only part of the value, so add the remaining ranges.
                bounds = np.flatnonzero(
                    np.diff(is_strict[start:end], prepend=True, append=True)
                )
                gaps = (start + bounds).reshape(-1, 2).tolist()
                findings += [(kind, *gap, probability, False) for gap in gaps]
        return sorted(
            findings, key=lambda finding: (PII_KINDS.index(finding[0]), finding[1])
        )

    def _accepted(self, text: str) -> Iterator[tuple[Span, float]]:
        candidates = find_candidate_spans(text)
        while batch := list(islice(candidates, CANDIDATE_BATCH_SIZE)):
            feature_rows = np.array([features(text, span) for span in batch], float)
            for span, probability in zip(
                batch, self.calibration(self.trees.margins(feature_rows))
            ):
                if probability >= self.thresholds[span.kind]:
                    yield span, float(probability)


def fit_pii_model(
    annotated: DataFrame | None = None,
    max_annotated: int = 5000,
    max_text_chars: int = 10_000,
    n_made_up: int = 8000,
    min_precision: float = 0.98,
) -> PiiModel:
    """Train a PII model on synthetic examples and up to ``max_annotated`` annotated texts.

    ``annotated`` has a ``text`` column and a ``spans`` column listing all of its PII by ``kind``,
    ``start`` and ``end``. Rows are skipped if either column is null or the text is longer than
    ``max_text_chars``. A quarter of the examples are held out to calibrate the scores and select
    thresholds that target ``min_precision``.
    """
    examples: list[TrainingExample] = list(generate_synthetic_examples(n_made_up))
    if annotated is not None:
        valid_df = annotated.where(length("text") <= max_text_chars).where(
            "spans IS NOT NULL"
        )
        sample = (
            valid_df.select("text", "spans")
            .orderBy(xxhash64("text"))
            .limit(max_annotated)
        )
        examples += [
            (text, [Span(span.kind, span.start, span.end) for span in spans])
            for text, spans in sample.toLocalIterator()
        ]
    _, feature_rows, labels = _label_candidates(
        example for i, example in enumerate(examples) if i % 4
    )
    trees = boosting.train(feature_rows, labels)

    kinds, feature_rows, labels = _label_candidates(examples[::4])
    margins = trees.margins(feature_rows)
    calibration = fit_calibration(margins, labels)
    thresholds = {
        kind: _select_threshold(
            calibration(margins[kinds == kind]), labels[kinds == kind], min_precision
        )
        for kind in PII_KINDS
    }
    return PiiModel(trees, calibration, thresholds)


def detect_pii(text: Column, model: PiiModel) -> Column:
    """Return an array of PII spans in the text, sorted by kind (``PII_KINDS`` order), then start.

    Each span has a ``kind``, code point offsets ``start`` and ``end`` (exclusive), ``probability``
    and ``is_strict``. Only strict spans of different kinds can overlap. Null and empty texts return
    an empty array. Ties in probability and length are broken by candidate generation order. Each
    text is processed independently and in full, so the result does not depend on other rows or
    columns.
    """

    @arrow_udf(from_arrow_type(_FINDINGS_ARROW_TYPE))
    def detect_batch(texts: pa.Array) -> pa.Array:
        findings: list[list] = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(False)
        ):
            findings[i] = model.find(texts[i].as_py())
        return pa.array(findings, _FINDINGS_ARROW_TYPE)

    return detect_batch(text.cast("string"))


def redacted(text: Column, model: PiiModel) -> Column:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``.

    Adjacent or overlapping spans are merged into one placeholder with the first span's kind. Nulls
    are preserved.
    """

    def redact(text: str) -> str:
        parts, cursor = [], 0
        for kind, start, end, *_ in sorted(
            model.find(text), key=lambda finding: finding[1]
        ):
            if start > cursor or not parts:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    @arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        may_contain_pii = pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(
            False
        )
        redacted_texts = [
            redact(text.as_py()) for text in texts.filter(may_contain_pii)
        ]
        return pc.replace_with_mask(
            texts, may_contain_pii, pa.array(redacted_texts, texts.type)
        )

    return redact_batch(text.cast("string"))


def _span_priority(accepted: tuple[Span, float]) -> tuple[float, int]:
    """Rank spans by highest rounded probability, then longest first to avoid partial redaction."""
    span, probability = accepted
    return -round(probability, 1), span.start - span.end


def _label_candidates(
    examples: Iterable[TrainingExample],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidate kinds, features and labels. Positives must match bounds and kind exactly."""
    candidates = [
        (span.kind, np.array(features(text, span), float), span in spans)
        for text, spans in examples
        for span in find_candidate_spans(text)
    ]
    if not candidates:
        raise ValueError("The examples hold too few candidates to learn from")
    return tuple(np.array(column) for column in zip(*candidates))


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that meets ``min_precision``, or 0.99 if none does."""
    for threshold in np.arange(50, 100) / 100:
        accepted = labels[probabilities >= threshold]
        if accepted.sum() >= min_precision * len(accepted):
            break
    return float(threshold)
