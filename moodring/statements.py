"""Reference implementations of the queries in DuckDB SQL, used to validate the Spark jobs.

Each SQL file is named after its query and lives in the ``sql`` directory of that query's package. The
statements are written for clarity on small tables, read those tables as views, and may use the shared
relations in ``sql/shared.sql``.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def with_shared_relations(statement: str) -> str:
    """Prepend the shared relation definitions to a SQL statement."""
    shared_sql = (_PACKAGE_DIR / "sql" / "shared.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{statement})"


def load_query_statements() -> dict[str, str]:
    """Return the SQL statements, including the shared relations, keyed by query name."""
    files = sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    return {
        file.stem: with_shared_relations(file.read_text(encoding="utf-8"))
        for file in files
    }
