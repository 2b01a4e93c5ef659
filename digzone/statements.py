"""DuckDB reference queries for validating job output on small tables.

Each query lives in a ``sql`` directory next to the code it describes. The queries are written for
clarity, hard-code the extract's settings, compare whole geometries by brute force, and share no
code with the Spark implementation.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def render_statement(name: str) -> str:
    """Render ``<name>.sql`` as one statement, recursively expanding ``$other`` file references.

    Views under ``sources`` become common table expressions, so each is computed once.
    """
    ctes: dict[str, str] = {}

    def expand(query_name: str) -> str:
        template = Template(SQL_FILES[query_name].read_text(encoding="utf-8"))
        body = template.substitute(
            {ref: expand(ref) for ref in template.get_identifiers()}
        )
        if SQL_FILES[query_name].parent.parent.name != "sources":
            return f"(\n{body})"
        ctes.setdefault(query_name, f"{query_name} AS (\n{body})")
        return query_name

    query = f"SELECT * FROM {expand(name)}"
    return f"WITH {', '.join(ctes.values())}\n{query}" if ctes else query
