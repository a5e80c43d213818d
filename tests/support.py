"""Helpers for comparing results."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from veilframe.crosscheck import load_query_sql


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, since they may have rounding errors."""

    def sort_key(row: tuple) -> tuple:
        exact_keys = [
            (0, 0) if v is None or isinstance(v, float) else (1, v) for v in row
        ]
        float_keys = [
            (1, 0) if v != v else (2, v) if isinstance(v, float) else (0, 0)
            for v in row
        ]
        return exact_keys, float_keys

    return sorted(rows, key=sort_key)


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, query: Callable, data_dir: str) -> int:
    """Assert that the schema and rows match the query's SQL run in DuckDB. Return the row count."""
    expected = run_duckdb(load_query_sql(query), data_dir)
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(
        _arrow_to_tuples(result_df.toArrow()), _arrow_to_tuples(expected), data_dir
    )
    return expected.num_rows


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], context: str = ""
) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{context} found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected), context


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan as text."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.rsplit("\n+- == Initial Plan ==", 1)[0]


def get_shuffle_metrics(
    df: DataFrame, metric: str = "shuffleRecordsWritten"
) -> list[int]:
    """Execute a DataFrame and return a metric (default: rows written) per shuffle in its final plan."""
    df.collect()
    metric_values = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            metric_values.append(node.metrics().apply(metric).value())
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return metric_values


def read_folder_as_text(folder: Path) -> str:
    """Recursively read all files as text, decoding Parquet, so tests can search for leaked data."""
    contents = (
        (
            pq.ParquetFile(path).read().to_pylist()
            if path.suffix == ".parquet"
            else path.read_bytes()
        )
        for path in folder.rglob("*")
        if path.is_file()
    )
    return "\n".join(map(str, contents))


def _arrow_to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-10, abs_tol=1e-12)
    return found == expected
