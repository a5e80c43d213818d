"""Named queries that run each corpus operator on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)

from veilframe.dataset import read_table
from veilframe.llm.captures import (
    PAGE_ID_FIELD,
    archive_pages,
    assemble_captures,
    get_metadata_field,
)
from veilframe.llm.decontamination import find_contamination
from veilframe.llm.exact_duplicates import find_exact_duplicates, without_whitespace
from veilframe.llm.language import fit_language_model, predict_language
from veilframe.llm.license_templates import FAMILY_NAME_TEMPLATES
from veilframe.llm.licenses import scan_licenses
from veilframe.llm.near_duplicates import SimilaritySettings, find_near_duplicates
from veilframe.llm.packing import pack_documents
from veilframe.llm.pii import fit_pii_model, detect_pii
from veilframe.llm.repeats import remove_repeats
from veilframe.llm.sampling import in_fold
from veilframe.llm.toxicity import fit_toxicity_model, predict_toxicity
from veilframe.llm.warc import read_records
from veilframe.workspace import make_output_path

TOXICITY_THRESHOLD = 0.7


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each benchmark item to the documents containing at least 80% of its 5-word shingles."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).drop("key")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed 1,024-token training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents")).placements


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's removed and retained text after removing repeats of 400+ bytes.

    ``n_repeated_words`` counts the words in repeats of at least 50 words, regardless of byte length.
    """
    n_repeated_words = aggregate(
        "repeated_words",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_repeats(
        read_table(spark, data_dir, "documents"), report_words=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        n_repeated_words.alias("n_repeated_words"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    prediction = predict_language(
        col("text"), fit_language_model(docs.filter(~is_held_out))
    )
    return docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        prediction.lang.alias("lang_pred"),
        prediction.score.alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity score and toxic spans, holding out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(1, 3)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = docs.select("doc_id", predict_toxicity(col("text"), model).alias("found"))
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "found.score",
        (col("found.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        _format_spans(col("found.spans"), "start", "end").alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of the strict spans."""
    pii_spans = detect_pii(col("text"), fit_pii_model()).alias("found")
    strict_spans = F.filter("found", lambda span: span.is_strict)

    def count_strict_spans(kind: str) -> Column:
        return size(F.filter(strict_spans, lambda span: span.kind == kind)).cast("long")

    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", pii_spans)
        .select(
            "doc_id",
            *(
                count_strict_spans(kind).alias(f"n_{kind}")
                for kind in ("email", "ip", "card", "phone")
            ),
            sha2(_format_spans(strict_spans, "kind", "start", "end"), 256).alias(
                "base_sha256"
            ),
            _format_spans(col("found"), "kind", "start", "end").alias("spans"),
        )
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages as WARC, read the files back and summarize each page's capture."""
    archive_dir = make_output_path(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    captures = assemble_captures(read_records(spark, archive_dir, with_payloads=False))

    def get_page_id(metadata_col: str) -> Column:
        return get_metadata_field(col(metadata_col), PAGE_ID_FIELD).cast("long")

    stored_response = coalesce("original.response", "response")
    return captures.select(
        get_page_id("metadata").alias("page_id"),
        stored_response.payload_bytes.alias("payload_bytes"),
        stored_response.payload_sha1.alias("payload_digest"),
        "response.record_type",
        get_page_id("original.metadata").alias("refers_to"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 80% 4-word shingle similarity."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilaritySettings(shingle_words=4)).drop("key")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the row to keep in each group."""
    report_cols = {"text_sha256": sha2(without_whitespace(col("text")), 256)}
    docs = read_table(spark, data_dir, "documents")
    return find_exact_duplicates(docs, report=report_cols).drop("key")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's matched licenses and where it names one of three license families."""
    template_names = [template.name for template in FAMILY_NAME_TEMPLATES]
    family_spans = F.filter("spans", lambda span: span.template.isin(template_names))

    def format_labels(spans: Column) -> Column:
        return array_join(array_sort(array_distinct(spans["label"])), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(family_spans).cast("long").alias("n_base"),
        array_min(family_spans["first_word"]).alias("first_word"),
        array_max(family_spans["first_word"]).alias("last_word"),
        format_labels(family_spans).alias("base_labels"),
        format_labels(col("spans")).alias("labels"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("score"),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    def format_span(span: Column) -> Column:
        return concat_ws(":", *(span[name].cast("string") for name in fields))

    return array_join(transform(spans, format_span), ",")
