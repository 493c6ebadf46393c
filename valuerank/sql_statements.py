"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each file is named after its query and stored in the ``sql`` directory next to it. The statements are written for
readability and for validating the Spark code, not for scale. A ``$name`` placeholder expands to the statement
of that name.
"""

from __future__ import annotations

from pathlib import Path
from string import Template


def load_sql_statements() -> dict[str, str]:
    """Return all SQL statements by name, with referenced statements inlined as subqueries."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    templates = {
        file.stem: Template(file.read_text(encoding="utf-8")) for file in files
    }

    def render(name: str) -> str:
        return templates[name].substitute(
            {ref: f"({render(ref)})" for ref in templates[name].get_identifiers()}
        )

    return {name: render(name) for name in templates}
