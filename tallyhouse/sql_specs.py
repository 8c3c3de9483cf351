"""Reference SQL specs for validating query results with DuckDB.

Each spec is stored in the ``sql`` folder next to its query's code and references the data folder's
tables by name. A ``{{name}}`` placeholder expands to another spec as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def expand(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``sql`` with the named spec as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_spec(match[1])})", sql)


def load_sql_spec(name: str) -> str:
    """Load a SQL spec with all placeholders expanded."""
    return expand(_SQL_FILES[name].read_text(encoding="utf-8"))


def has_sql_spec(name: str) -> bool:
    """Return whether a SQL spec with this name exists."""
    return name in _SQL_FILES
