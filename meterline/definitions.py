"""Reference SQL definitions of the job outputs.

Each package stores its definitions in its `sql` folder, in the DuckDB dialect. They favor clarity
over scalability, and the tests compare the Spark jobs against them. A `{{name}}` placeholder
includes another definition as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition exists. Models and approximate jobs have none."""
    return name in _files()


def load_sql_definition(name: str) -> str:
    """Load a definition and expand its includes into a standalone query over the input tables."""
    sql = _files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
