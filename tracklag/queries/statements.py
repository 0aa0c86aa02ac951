"""Reference SQL for the queries, in the DuckDB dialect, over views named after the tables.

The statements define the expected results for the Spark job tests and are not tuned for speed.
A file may start with `-- uses: a, b` to include other SQL files from the folder as CTEs.
"""

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")
_USES_DIRECTIVE = "-- uses:"


def load_statement(name: str, sql_folder: Path = SQL_FOLDER) -> str:
    """Load `<name>.sql`, recursively inlining its dependencies as CTEs."""
    sql = (sql_folder / f"{name}.sql").read_text(encoding="utf-8")
    if not sql.startswith(_USES_DIRECTIVE):
        return sql
    header, body = sql.split("\n", 1)
    dependencies = [
        part.strip() for part in header.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    ctes = ",\n".join(f"{dep} AS (\n{load_statement(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"
