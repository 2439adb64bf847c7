"""Reference DuckDB queries for the exact jobs, used to validate the Spark results.

Each query is named after its job and stored in the ``sql`` folder next to it. A ``${name}``
placeholder inlines another query as a subquery; those in ``sql/parts`` are only used that way.
"""

from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


def sql_definitions() -> dict[str, str]:
    """Return each job's fully expanded SQL query, keyed by job name."""
    files = {file.stem: file for file in _PACKAGE_DIR.glob("*/sql/**/*.sql")}

    def expand_query(name: str) -> str:
        template = Template(files[name].read_text(encoding="utf-8"))
        subqueries = {
            identifier: f"(\n{expand_query(identifier)})"
            for identifier in template.get_identifiers()
        }
        return template.safe_substitute(subqueries)

    return {
        name: expand_query(name)
        for name, file in sorted(files.items())
        if file.parent.name == "sql"
    }
