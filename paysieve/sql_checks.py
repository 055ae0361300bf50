"""DuckDB reference queries that the tests compare Spark job results against.

A job's query is ``sql/<job name>.sql`` next to its module. It is written for clarity, not for scale. Its first line
may list the shared CTE files it depends on, as in ``-- uses: input_tables, clean_rows``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_FILES = {
    "input_tables": _PACKAGE_DIR / "sources/sql/input_tables.sql",
    "feeds": _PACKAGE_DIR / "sources/sql/feeds.sql",
    "csv_records": _PACKAGE_DIR / "sources/sql/csv_records.sql",
    "clean_rows": _PACKAGE_DIR / "operators/sql/clean_rows.sql",
}


def get_reference_sql(job: Callable) -> str | None:
    """Return a job's reference query over views named after the input tables, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not path.exists():
        return None
    sql = path.read_text(encoding="utf-8")
    if not sql.startswith("-- uses: "):
        return sql
    header, statement = sql.split("\n", 1)
    dependencies = header.removeprefix("-- uses: ").split(", ")
    ctes = (
        _SHARED_SQL_FILES[name].read_text(encoding="utf-8").rstrip()
        for name in dependencies
    )
    return "WITH\n" + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"
