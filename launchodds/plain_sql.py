"""Reference SQL implementations of the jobs, in the DuckDB dialect.

Each package keeps its statements in a ``sql`` directory. They are written for simplicity rather than scale,
and the tests compare the Spark jobs against them. A ``-- uses: a, b`` directive on the first line makes the
statements ``a`` and ``b`` available as CTEs.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_find_sql_files())


def build_statement(name: str) -> str:
    """Build the named statement with its dependencies as CTEs, ready to run against the input tables."""
    files = _find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        first_line = sql.partition("\n")[0]
        if first_line.startswith(_USES_DIRECTIVE):
            for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
