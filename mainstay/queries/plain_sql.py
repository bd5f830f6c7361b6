"""Independent DuckDB SQL reference implementations that define each query's expected result.

The statements favour clarity over speed, using full-table windows, pairwise joins and textbook formulas. Each is
one file in `sql/` and declares its dependencies on other files in a `-- uses:` line.
"""

import re
from importlib.resources import files

_FOLDER = files(__package__) / "sql"


def _read_sql(name: str) -> str:
    return (_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def _collect_ctes(sql: str, ctes: dict[str, str]) -> dict[str, str]:
    for name in (
        " ".join(re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE))
        .replace(",", " ")
        .split()
    ):
        if name not in ctes:
            _collect_ctes(_read_sql(name), ctes)
            ctes[name] = _read_sql(name)
    return ctes


def complete(sql: str) -> str:
    """Return a self-contained statement with all of its dependencies prepended as CTEs."""
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})"
        for name, body in _collect_ctes(sql, {}).items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})" if cte_sql else sql


def build_statement(name: str) -> str:
    """Build the SQL for the named query. It expects views with the same names as the input tables."""
    return complete(_read_sql(name))


def has_statement(name: str) -> bool:
    return (_FOLDER / f"{name}.sql").is_file()
