"""Reference SQL that defines each query's expected result, used to test the Spark code.

Each package stores its statements in its ``sql`` directory. They run on DuckDB over the raw tables
and favour clarity over scalability. A ``{{name}}`` placeholder refers to another statement's result.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
DEFINITION_NAMES = frozenset(_SQL_FILES)


def expand_sql(statement: str) -> str:
    """Recursively expand ``{{name}}`` placeholders into subqueries."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_definition(match[1])})", statement
    )


def load_definition(name: str) -> str:
    return expand_sql(_SQL_FILES[name].read_text(encoding="utf-8"))
