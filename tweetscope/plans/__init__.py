"""Reports and jobs, each a function of DataFrames.

Queries whose result SQL can state exactly have a reference query in
``plans/sql/<name>.sql``, written for DuckDB over the tables registered as
views under their names; the test suite compares each job with it.
"""

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str | None:
    """The reference SQL of query ``name``, or None when it has none."""
    path = os.path.join(SQL_DIR, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as f:
        return f.read()


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
