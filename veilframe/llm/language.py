"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample and shipped to executors in the task closure. Each text
is split into fixed-length byte windows, whose class probabilities are averaged. Prediction needs
no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from veilframe.llm import byte_cnn
from veilframe.llm.documents import split_text_batch
from veilframe.llm.sampling import balanced_sample

UNDETERMINED_LANGUAGE = "und"

SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. With no training data, ``languages`` is empty and ``network`` is None."""

    languages: tuple[str, ...]
    network: byte_cnn.ByteCnn | None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted ``lang`` and its ``score`` for each text."""
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        rows = np.flatnonzero(has_letter)
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.network and len(rows):
            encoded_texts = texts.filter(has_letter).cast(pa.large_binary()).to_pylist()
            windows, counts = byte_cnn.to_windows(encoded_texts)
            weights = np.count_nonzero(
                windows != byte_cnn.PADDING_BYTE, axis=1, keepdims=True
            )
            weighted_probs = self.network.probabilities(windows) * weights
            sums = np.add.reduceat(weighted_probs, np.cumsum(counts) - counts)
            labels[rows], scores[rows] = sums.argmax(axis=1), sums.max(
                axis=1
            ) / sums.sum(axis=1)
        lang_codes = pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(labels)
        return pa.StructArray.from_arrays([lang_codes, scores], ["lang", "score"])


def fit_language_model(
    labelled_docs: DataFrame,
    max_docs: int = 8000,
    excerpt_chars: int = 512,
    filters_per_width: int = 24,
    steps: int = 800,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_docs`` rows, balanced across languages.

    Each sampled text contributes one excerpt, at an offset derived from its hash. Rows with no
    language or no letters are skipped, and excerpts are deduplicated. For dozens of languages,
    increase ``max_docs``, ``filters_per_width`` and ``steps`` together.
    """
    text = col("text")
    n_offsets = greatest(length(text) - excerpt_chars + 1, lit(1))
    excerpts = labelled_docs.select(
        col("lang").cast("string"),
        xxhash64("doc_id", text).alias("draw"),
        substring(text, pmod(xxhash64(text), n_offsets) + 1, excerpt_chars).alias(
            "text"
        ),
    )
    sample = balanced_sample(excerpts, "lang", col("draw"), max_docs).collect()
    examples = sorted(
        {(r.lang, r.text) for r in sample if any(map(str.isalpha, r.text or ""))}
    )
    if not examples:
        return LanguageModel((), None)
    languages, labels = np.unique([lang for lang, _ in examples], return_inverse=True)
    windows, counts = byte_cnn.to_windows([text.encode() for _, text in examples])
    network = byte_cnn.train(
        windows, labels.repeat(counts), filters_per_width=filters_per_width, steps=steps
    )
    return LanguageModel(tuple(languages.tolist()), network)


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of the most likely ``lang`` and its ``score`` (mean probability over bytes).

    Returns ``und`` with a score of 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken by language sort order. Each text is scored in full and
    independently, so the result does not depend on other rows or columns.
    """

    @arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.predict(chunk) for chunk in split_text_batch(texts, SLICE_BYTES)]
        )

    return identify(text.cast("string"))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows with a detected language scoring at least ``min_score``, preserving all columns."""
    prediction = predict_language(col("text"), model)
    return docs.filter(
        (prediction.lang != UNDETERMINED_LANGUAGE) & (prediction.score >= min_score)
    )
