"""Load the DuckDB reference SQL for each query."""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def list_sql_files() -> dict[str, Path]:
    """Return the path of every SQL file in the package, keyed by query name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def load_sql(name: str) -> str:
    """Return the named query as a self-contained statement over the fleet's tables."""
    return inline_dependencies(list_sql_files()[name].read_text(encoding="utf-8"))


def inline_dependencies(statement: str) -> str:
    """Recursively prepend the queries in a statement's `-- uses:` directive as CTEs."""
    sql_files, ctes = list_sql_files(), {}

    def collect_dependencies(sql: str) -> None:
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for name in (
                    line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
                ):
                    body = sql_files[name].read_text(encoding="utf-8")
                    collect_dependencies(body)
                    ctes.setdefault(name, body)

    collect_dependencies(statement)
    if not ctes:
        return statement
    cte_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})"
