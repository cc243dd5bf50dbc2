"""Reference SQL implementations of the queries, used to verify their results independently.

Each package keeps these statements in its `sql` directory, one file per result. They target DuckDB,
follow the definitions directly without optimizing for scale, and read from views named after the
input tables. A statement may reference another by name.
"""

import re
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def find_sql_files(*extra_folders: Path) -> dict[str, Path]:
    folders = [*Path(__file__).parent.glob("*/sql"), *extra_folders]
    return {path.stem: path for folder in folders for path in folder.glob("*.sql")}


def build_sql_statement(name: str, *extra_folders: Path) -> str:
    """Build the SQL for statement `name`, including its transitive dependencies as CTEs."""
    files, ctes = find_sql_files(*extra_folders), {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
            if dependency in files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
