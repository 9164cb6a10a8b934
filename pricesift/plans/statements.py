"""What the queries return, stated a second time in DuckDB's SQL. The tests compare the two.

``sql/<query>.sql`` states one query over views named like the input tables. ``{{name}}`` stands for the statement of
another file, and ``{{name argument}}`` also fills that file's ``{{argument}}``. Files that start with an underscore
only serve as such parts.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?: (.+?))?\}\}")


def list_sql_queries() -> list[str]:
    """The names of the queries that have a statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if not file.name.startswith("_")
    )


def render_sql(name: str, argument: str | None = None) -> str:
    """The complete SQL of a query or part."""
    text = (
        (_SQL_DIR / f"{name}.sql")
        .read_text(encoding="utf-8")
        .replace("{{argument}}", argument or "")
    )
    return _INCLUDE_PATTERN.sub(lambda part: f"(\n{render_sql(*part.groups())})", text)
