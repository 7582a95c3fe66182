"""Reference SQL definitions of the named queries.

Each package stores them in its ``sql`` folder, one file per query. They are written for DuckDB and
favour simplicity over scalability; the tests compare the Spark results against them. A file can
include another as a subquery with a ``{{package.name}}`` placeholder.
"""

import re
from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable

_SUBQUERY_PATTERN = re.compile(r"\{\{(\w+)\.(\w+)\}\}")


def definition_sql(query: Callable) -> str | None:
    """Return the reference SQL for ``query``, or None if it has no SQL equivalent."""
    package = query.__module__.removeprefix(f"{__package__}.").partition(".")[0]
    file = _get_sql_file(package, query.__name__)
    return _expand_subqueries(file) if file.is_file() else None


def _get_sql_file(package: str, name: str) -> Traversable:
    return resources.files(__package__) / package / "sql" / f"{name}.sql"


def _expand_subqueries(file: Traversable) -> str:
    sql = file.read_text(encoding="utf-8")
    return _SUBQUERY_PATTERN.sub(
        lambda match: f"(\n{_expand_subqueries(_get_sql_file(*match.groups()))})", sql
    )
