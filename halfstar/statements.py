"""Reference SQL for each job's output, written in DuckDB's dialect against the input table names.

These are independent, unoptimised implementations that the tests compare the jobs with. Each lives in the
``sql`` folder next to its job and is named after the job; ``$name`` expands to ``plans/sql/shared/name.sql``.
"""

import re
from importlib.resources import files

_PACKAGE_ROOT = files("halfstar")
_SQL_FOLDERS = (_PACKAGE_ROOT / "plans" / "sql", _PACKAGE_ROOT / "streaming" / "sql")
_SHARED_SQL_FOLDER = _SQL_FOLDERS[0] / "shared"


def expand_fragments(sql: str) -> str:
    """Recursively replace ``$name`` placeholders with the shared SQL fragments they reference."""
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: "\n"
        + expand_fragments((_SHARED_SQL_FOLDER / f"{match[1]}.sql").read_text("utf-8")),
        sql,
    )


def load_statements() -> dict[str, str]:
    """Return the fully expanded SQL statements, keyed by job name."""
    sql_files = (
        file
        for folder in _SQL_FOLDERS
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    )
    return dict(
        sorted(
            (file.name.removesuffix(".sql"), expand_fragments(file.read_text("utf-8")))
            for file in sql_files
        )
    )
