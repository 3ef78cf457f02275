"""Reference queries for each report, written in plain DuckDB SQL over the raw tables.

These queries are not designed to scale. They are the oracle that the tests compare the reports
against. ``$name`` expands to the common table expressions (CTEs) in ``shared/name.sql``.
"""

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent


def expand_macros(statement: str) -> str:
    """Replace each ``$name`` macro in a statement with its shared CTEs."""
    macros = {
        path.stem: path.read_text().strip() for path in _SQL_DIR.glob("shared/*.sql")
    }
    return Template(statement).safe_substitute(macros)


def load_statements() -> dict[str, str]:
    """Load every ``<report>.sql`` with its macros expanded, keyed by report name."""
    return {
        path.stem: expand_macros(path.read_text())
        for path in sorted(_SQL_DIR.glob("*.sql"))
    }
