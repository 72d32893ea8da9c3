"""Reference SQL implementations of the queries, used as an independent check on the Spark versions.

Each `sql` directory holds one DuckDB statement per result, which reads the raw feeds with the default settings' dates.
A statement declares its dependencies in a line of the form `-- uses: one, other`.
"""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def files() -> dict[str, Path]:
    """Return the SQL file paths, keyed by result name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def build_standalone_sql(name: str) -> str:
    """Return the named statement with its transitive dependencies prepended as common table expressions."""
    sql_by_name: dict[str, str] = {}

    def add_with_dependencies(statement_name: str) -> None:
        sql = files()[statement_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split(","):
                    add_with_dependencies(dependency.strip())
        sql_by_name.setdefault(statement_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
