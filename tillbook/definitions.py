"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package stores them in its `sql` directory. They specify the expected results and are not optimized; the tests
validate the Spark output against them. A definition can include another as a subquery with `${its_name}`.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_PATHS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def get_definition_names() -> set[str]:
    return set(_SQL_PATHS)


def load_definition(name: str) -> str:
    """Load `<name>.sql`, recursively expanding references to other definitions as subqueries."""
    sql = _SQL_PATHS[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_definition(match[1])})", sql)
