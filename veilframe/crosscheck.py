"""Independent DuckDB SQL reference implementations of the named queries.

Each query has a SQL file of the same name in the ``sql`` folder next to its module. The SQL refers
to the data folder's tables by name and favors obvious correctness over performance. ``${name}``
expands to the shared subquery in ``veilframe/sql/name.sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sql"


def has_sql(query: Callable) -> bool:
    return _get_sql_path(query).is_file()


def load_query_sql(query: Callable) -> str:
    """Return a self-contained SQL statement equivalent to the query with its default arguments."""
    return _expand_sql_includes(_get_sql_path(query))


def _get_sql_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def _expand_sql_includes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{_expand_sql_includes(_SHARED_SQL_DIR / f'{match[1]}.sql')})",
        sql,
    )
