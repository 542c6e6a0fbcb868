"""Reference SQL statements, in DuckDB's dialect, used to validate the results of the Spark jobs.

Each is stored in the `sql` folder next to the code it validates. An optional first line, `-- uses: a, b`, declares
the other statements that it reads as tables.
"""

from pathlib import Path

PACKAGE_FOLDER = Path(__file__).parent
USES_DIRECTIVE = "-- uses:"


def build_statement(name: str, *extra_roots: Path) -> str:
    """Build the SQL statement `name`, prepending its transitive dependencies as common table expressions."""
    sql_files = {
        file.stem: file
        for root in (PACKAGE_FOLDER, *extra_roots)
        for file in root.glob("*/sql/*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> None:
        body = sql_files[table].read_text(encoding="utf-8")
        if body.startswith(USES_DIRECTIVE):
            dependencies, body = body.removeprefix(USES_DIRECTIVE).split("\n", 1)
            for dependency in dependencies.split(","):
                add_cte(dependency.strip())
        ctes.setdefault(table, body)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{table} AS (\n{body})" for table, body in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
