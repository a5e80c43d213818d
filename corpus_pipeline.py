"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input schema, regardless of column names.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from veilframe.dataset import read_table
from veilframe.llm.decontamination import drop_contaminated
from veilframe.llm.exact_duplicates import drop_exact_duplicates
from veilframe.llm.language import fit_language_model, filter_by_language_score
from veilframe.llm.near_duplicates import drop_near_duplicates
from veilframe.llm.packing import pack_documents
from veilframe.workspace import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the corpus's labelled languages.

    Null texts and texts without letters are dropped. Labels are optional per row, but if no row
    is labelled, no language is known and all rows are dropped. Duplicate rows get the same result.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id.

    Null and empty texts form one group. Duplicate rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster linked by 80% Jaccard similarity of five-word shingles.

    Null texts and texts without words are all kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of any benchmark item's five-word shingles.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return each piece's placement in a 1,024-token sequence.

    A null or empty text produces only the end-of-document token.
    """
    return pack_documents(docs).placements


PIPELINE_STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
