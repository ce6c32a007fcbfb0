"""Reference SQL definitions of each job's output, in the DuckDB dialect.

Each ``.sql`` file lives in its job's package and specifies the expected result without optimising
for scale. The tests validate the Spark jobs against these queries. A ``-- uses: a, b`` directive
lists the other definitions that a file depends on.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_definition(name: str) -> str:
    """Return a self-contained query over the input tables, with dependencies inlined as CTEs."""
    sql_files = _find_sql_files()
    sql_by_name: dict[str, str] = {}

    def add_definition(definition_name: str) -> None:
        sql = sql_files[definition_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_definition(dependency.strip())
        sql_by_name.setdefault(definition_name, sql)

    add_definition(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
