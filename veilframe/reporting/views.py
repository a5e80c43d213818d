"""Define the four reporting views and provide SQL access to them and the persons table."""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, desc, row_number

from veilframe.reporting import distributions
from veilframe.sources.tables import Table

PERSONS_TABLE = "persons"

# Catalog views can only be stored as SQL text, so these reimplement ``operators.shares`` in SQL.
_SHARE_OF_TOTAL = """
    WITH counts AS (SELECT {column} AS {label}, count(*) AS user_count FROM {{table}} GROUP BY 1)
    SELECT *,
           round(user_count * 100D / (SELECT sum(user_count) FROM counts) * 100) / 100 AS percentage
    FROM counts
"""

_SHARE_WITHIN_COUNTRY = """
    WITH counts AS (
        SELECT country, email AS email_provider, count(*) AS user_count FROM {table} GROUP BY 1, 2
    ),
    totals AS (SELECT country AS parent, count(*) AS total FROM {table} GROUP BY 1)
    SELECT counts.*, round(user_count * 100D / total * 100) / 100 AS country_percentage
    FROM counts LEFT JOIN totals ON country = parent
"""


@dataclass(frozen=True)
class View:
    """A view definition whose source table is supplied when the view is created.

    Attributes:
        name: The view's name in the catalog.
        query: Spark SQL with a ``{table}`` placeholder for the table name.
        order: Sort columns, with nulls last. Prefix a column with ``-`` to sort descending.
        compute: The equivalent DataFrame transformation, for use without a catalog.
    """

    name: str
    query: str
    order: Sequence[str] = ()
    compute: Callable[[DataFrame], DataFrame] | None = None

    def bound_to(self, table: str) -> str:
        """Render the view's SQL for the given table."""
        sort_keys = [
            f"{key[1:]} DESC" if key[0] == "-" else f"{key} NULLS LAST"
            for key in self.order
        ]
        order_by = f" ORDER BY {', '.join(sort_keys)}" if sort_keys else ""
        return self.query.replace("{table}", table) + order_by

    def head(self, df: DataFrame, limit: int = 10) -> DataFrame:
        """Return the first ``limit`` rows in the view's sort order, with a 1-based ``position``."""
        sort_keys = [
            desc(key[1:]) if key[0] == "-" else asc_nulls_last(key)
            for key in self.order
        ]
        top_rows = df.orderBy(*sort_keys).limit(limit)
        return top_rows.withColumn(
            "position", row_number().over(Window.orderBy(*sort_keys))
        )


REPORTING_VIEWS = (
    View(
        "email_provider_stats",
        _SHARE_OF_TOTAL.format(column="email", label="email_provider"),
        ("-user_count", "email_provider"),
        distributions.email_provider_stats,
    ),
    View(
        "country_stats",
        _SHARE_OF_TOTAL.format(column="country", label="country"),
        ("-user_count", "country"),
        distributions.country_stats,
    ),
    View(
        "email_by_country",
        _SHARE_WITHIN_COUNTRY,
        ("country", "-user_count", "email_provider"),
        distributions.email_by_country,
    ),
    View(
        "age_group_stats",
        _SHARE_OF_TOTAL.format(column="birthday", label="age_group"),
        ("age_group",),
        distributions.age_group_stats,
    ),
)


def define_views(
    persons: Table, database: str | None = None, views: Sequence[View] = REPORTING_VIEWS
) -> str:
    """Register a table as ``persons`` and create or replace the views over it. Idempotent.

    Returns the database name. By default, each table path gets its own database.
    """
    spark = persons.spark
    database = (
        database or f"persons_{hashlib.sha256(persons.path.encode()).hexdigest()[:16]}"
    )
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE {_quote_identifier(database)}")
    table = f"{_quote_identifier(database)}.{PERSONS_TABLE}"
    persons.register(table)
    for view in views:
        name = f"{_quote_identifier(database)}.{_quote_identifier(view.name)}"
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {view.bound_to(table)}")
    return database


def list_views(spark: SparkSession, database: str) -> list[str]:
    """Return the sorted view names in a database, excluding temporary views."""
    views = spark.sql(f"SHOW VIEWS IN {_quote_identifier(database)}").collect()
    return sorted(view.viewName for view in views if not view.isTemporary)


def run_sql(
    spark: SparkSession,
    database: str,
    query: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL query, resolving unqualified table and view names against ``database``.

    ``:name`` parameter markers are bound as values, never as SQL text. Query errors propagate.
    """
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(_quote_identifier(database))
    try:
        return spark.sql(query, args=dict(parameters or {}))
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
