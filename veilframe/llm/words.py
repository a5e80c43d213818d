"""Word n-grams implemented with built-in Spark expressions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)


def word_ngrams(words: Column, n: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each n-gram in order. Return an empty array for fewer than ``n`` words.

    ``words`` should be a plain column: an expression would be evaluated once per n-gram.
    """
    starts = sequence(lit(1), size(words) - n + 1)
    ngrams = transform(starts, lambda start: func(F.slice(words, start, n)))
    return when(size(words) >= n, ngrams).otherwise(array())


def ngram_hashes(words: Column, n: Column) -> Column:
    return word_ngrams(words, n, xxhash64)


def explode_ngram_hashes(texts: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one (``key``, ``place``, ``hash``) row per n-gram of each given size.

    The hashes match ``ngram_hashes``. Spark interprets higher-order function lambdas, so to keep
    full corpus scans in codegen, the n-grams are built by zipping shifted copies of ``words``.
    """
    offsets = range(max(ngram_sizes, default=1))
    shifted = (F.slice("words", offset + 1, size("words")) for offset in offsets)
    ngram = [col("run")[str(offset)] for offset in offsets]
    hashes = (when(ngram[n - 1].isNotNull(), xxhash64(*ngram[:n])) for n in ngram_sizes)
    return (
        texts.select("key", posexplode(arrays_zip(*shifted)).alias("place", "run"))
        .select(
            "key", "place", explode(array(*hashes).cast("array<bigint>")).alias("hash")
        )
        .filter(col("hash").isNotNull())
    )


def shingle_set(words: Column, n: Column) -> Column:
    """Return the distinct word n-grams as space-separated strings."""
    return array_distinct(word_ngrams(words, n, lambda ngram: array_join(ngram, " ")))
