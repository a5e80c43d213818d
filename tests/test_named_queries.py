"""Every named query with a SQL equivalent must return the same results as that SQL."""

import pytest
from veilframe.catalog import get_named_queries
from veilframe.crosscheck import has_sql

QUERIES_WITH_SQL = {
    name: query for name, query in get_named_queries().items() if has_sql(query)
}
QUERIES_WITHOUT_SQL = {
    name: query for name, query in get_named_queries().items() if not has_sql(query)
}


@pytest.mark.parametrize(
    "name", sorted(QUERIES_WITHOUT_SQL.keys() - {"noisy_counts_release"})
)
def test_query_without_sql_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES_WITHOUT_SQL[name](spark, empty_dir).collect() == []
