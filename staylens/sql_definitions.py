"""Load the reference SQL used to validate a query's result with DuckDB.

A definition is a ``.sql`` file named after the query, next to its module. It may use ``${name}`` to include the shared
subquery ``sources/name.sql``, and ``${name(argument)}`` to include the shared expression ``functions/name.sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?:\((.*?)\))?\}")


def load_sql_definition(query: Callable) -> str | None:
    """Return a self-contained statement over views named after the tables, or None if the query has no definition."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    def render_include(match: re.Match) -> str:
        name, argument = match.groups()
        sql = _expand_includes(
            _PACKAGE_DIR / ("functions" if argument else "sources") / f"{name}.sql"
        )
        return f"(\n{sql.replace('$argument', f'({argument})')})"

    return _INCLUDE_PATTERN.sub(render_include, path.read_text(encoding="utf-8"))
