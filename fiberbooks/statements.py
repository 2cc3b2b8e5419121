"""Reference SQL for each query, in the DuckDB dialect.

The statements live in each package's `sql` directory and favour clarity over speed. The tests compare every query
against its reference SQL. A `${name}` placeholder inlines another statement, so a job can be composed from its steps.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Estimates and trained models have none."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load the named statement and expand its placeholders recursively. It expects views named after the tables."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            placeholder: load_sql(placeholder)
            for placeholder in template.get_identifiers()
        }
    )
