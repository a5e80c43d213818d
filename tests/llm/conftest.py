from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.samples import make_arrow_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


@pytest.fixture
def corpus_folder(spark, tmp_path: Path):
    """Return a function that writes the given tables as Parquet. Omitted tables are empty."""

    def write_tables(**rows_by_table: list[tuple]) -> str:
        for name, schema in SCHEMAS.items():
            table = make_arrow_table(
                rows_by_table.get(name, []), StructType.fromDDL(schema)
            )
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables
