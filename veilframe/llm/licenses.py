"""License detection using diagonal voting.

Each word n-gram in a document is hashed and joined to its positions in the templates. Each match
votes for a diagonal: its document position minus its template position. An exact copy of a template
puts all its votes on one diagonal, and each inserted or deleted word shifts later votes to an
adjacent one. Nearby diagonals are merged into candidate spans, which are verified against the text.

Only built-in Spark functions are used. Votes are aggregated before the shuffle, every group is
scoped to one document, and only texts with a candidate span are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    inline,
    lag,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    size,
    struct,
    transform,
    translate,
    when,
)

from veilframe.llm.documents import select_keyed_texts, join_document_text
from veilframe.llm.license_templates import TEMPLATES, LicenseTemplate
from veilframe.llm.words import explode_ngram_hashes, ngram_hashes, shingle_set
from veilframe.workspace import materialize

# ASCII letters and digits, plus all non-ASCII characters. The negated class is far slower in Java.
WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"

# Size limit for the broadcast templates. Large enough for the full text of every common license.
MAX_TEMPLATE_CHARS = 10_000_000


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
    max_drift: int = 8,
) -> DataFrame:
    """Find all document spans that match a license template.

    Returns ``key``, ``doc_id``, ``first_word`` and ``end_word`` (zero-based, end-exclusive), the
    ``template`` and its ``label``, and ``score``, the fraction of the template's n-grams found in
    the span. A single edit may insert or delete up to ``max_drift`` words, capped at a quarter of
    the template length. Null and empty texts have no spans. Duplicate rows are reported once, and
    null ids are preserved. Other columns are ignored. Texts are never truncated, and empty input
    returns no rows.
    """
    templates_df = _build_template_table(
        docs.sparkSession, templates, ngram_size, max_drift
    )
    spans = materialize(
        _merge_diagonals(_count_diagonal_votes(docs, templates_df), templates_df)
    )
    return _verify_spans(spans, docs, templates_df)


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and sorted ``spans`` (possibly empty) for each input row."""
    span = struct("first_word", "end_word", "template", "label", "score")
    spans_by_doc = find_license_spans(docs, templates).groupBy("key")
    spans_by_doc = spans_by_doc.agg(array_sort(collect_list(span)).alias("spans"))
    n_words = regexp_count("text", lit(WORD_PATTERN)).cast("long")
    word_counts = select_keyed_texts(docs).select("key", n_words.alias("n_words"))
    return word_counts.join(spans_by_doc, "key", "left").select(
        "key.doc_id", "n_words", coalesce("spans", array()).alias("spans")
    )


def _build_template_table(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    ngram_size: int,
    max_drift: int,
) -> DataFrame:
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Templates must hold 1 to {MAX_TEMPLATE_CHARS} characters in all"
        )
    rows = (
        struct(*map(lit, (template_no, *row)))
        for template_no, row in enumerate(templates)
    )
    n_words = size("wording")
    drift = least(lit(max_drift), floor(n_words / 4))
    return materialize(
        spark.range(1, numPartitions=1)
        .select(inline(array(*rows)))
        .toDF("template_no", "template", "label", "text", "min_score")
        .withColumn("wording", _tokenize_words())
        .filter(n_words > 0)
        .withColumn("width", least(n_words, lit(ngram_size)))
        .withColumn("grams", shingle_set(col("wording"), col("width")))
        .withColumn("drift", when(col("min_score") < 1, drift).otherwise(0))
        .drop("text")
    )


def _count_diagonal_votes(docs: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return the vote count and first and last positions per document, template and diagonal."""
    widths = sorted(
        row.width for row in templates_df.select("width").distinct().collect()
    )
    hashes = ngram_hashes(col("wording"), col("width"))
    index = templates_df.select(
        "template_no", posexplode(hashes).alias("template_place", "hash")
    )
    return (
        explode_ngram_hashes(
            select_keyed_texts(docs).select("key", _tokenize_words().alias("words")),
            widths,
        )
        .join(broadcast(index), "hash")
        .groupBy(
            "key",
            "template_no",
            (col("place") - col("template_place")).alias("diagonal"),
        )
        .agg(
            count("*").alias("votes"),
            F.min("place").alias("first"),
            F.max("place").alias("last"),
        )
    )


def _merge_diagonals(votes: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Merge nearby diagonals and collect each document's ``spans`` with enough votes to match."""
    min_votes = floor(col("min_score") * size("grams")).alias("needed")
    match_rules = templates_df.select("template_no", "width", "drift", min_votes)
    diagonal_window = Window.partitionBy("key", "template_no").orderBy("diagonal")
    diagonal_gap = col("diagonal") - lag("diagonal").over(diagonal_window)
    return (
        votes.join(broadcast(match_rules), "template_no")
        .withColumn("is_apart", diagonal_gap > col("drift"))
        .withColumn("band", count_if("is_apart").over(diagonal_window))
        .groupBy("key", "template_no", "band", "needed")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("first").alias("first_word"),
            F.max(col("last") + col("width")).alias("end_word"),
        )
        .filter("votes >= needed")
        .groupBy("key")
        .agg(
            collect_list(struct("template_no", "first_word", "end_word")).alias("spans")
        )
    )


def _verify_spans(
    spans: DataFrame, docs: DataFrame, templates_df: DataFrame
) -> DataFrame:
    def add_span_words(span: Column) -> Column:
        words = F.slice("words", span.first_word + 1, span.end_word - span.first_word)
        return span.withField("found", words)

    shared_ngrams = array_intersect("grams", shingle_set(col("found"), col("width")))
    requires_exact_match = col("min_score") >= 1
    return (
        join_document_text(spans, docs)
        # Wrap tokenization in explode so it isn't re-evaluated for each span inside the lambda.
        .select("key", "spans", explode(array(_tokenize_words())).alias("words"))
        .select("key", inline(transform("spans", add_span_words)))
        .join(broadcast(templates_df), "template_no")
        .withColumn("score", size(shared_ngrams) / size("grams"))
        .filter(col("score") >= col("min_score"))
        .filter(~requires_exact_match | (col("found") == col("wording")))
        .select(
            "key",
            "key.doc_id",
            col("first_word").cast("long"),
            col("end_word").cast("long"),
            "template",
            "label",
            "score",
        )
    )


def _tokenize_words() -> Column:
    lowercased = translate(
        "text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)
