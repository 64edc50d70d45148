"""Reference SQL for the queries, written for DuckDB against a capture's tables.

The SQL files are in each package's ``sql`` directory. They favour clarity over scalability, and the tests
validate the Spark jobs against them. A ``{{name}}`` placeholder includes the contents of another SQL file.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the named query has a reference SQL definition."""
    return name in _files()


def get_sql_definition(name: str) -> str:
    """Return the named SQL statement with all includes expanded recursively."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: get_sql_definition(match[1]), template
    )
