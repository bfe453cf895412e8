"""Reference SQL specs that define the expected query results in tests.

Each ``<name>.sql`` file is stored next to the code it describes. Specs are straightforward DuckDB
SQL over views named after the tables. ``${other}`` expands to ``other.sql`` as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_spec(name: str) -> bool:
    return name in _SQL_FILES


def load_spec(name: str) -> str:
    """Load a query's SQL spec with all references expanded."""
    return expand_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the referenced spec as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_spec(match[1])})", sql)
