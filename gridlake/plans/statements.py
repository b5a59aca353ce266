"""Reference DuckDB SQL for independently verifying the results of the named queries.

Each `<query>.sql` is stored next to its query and reads the input tables by name. It may also
reference any shared CTE defined in `terms/<term>.sql`, such as `hourly_demand`.
"""

import re
from collections.abc import Sequence
from graphlib import TopologicalSorter
from pathlib import Path

SQL_FOLDER = Path(__file__).parent


def load(folders: Sequence[Path] = (SQL_FOLDER,)) -> dict[str, str]:
    """Load the SQL statements in `folders`, keyed by name, with their CTEs prepended."""
    paths = (path for folder in folders for path in sorted(folder.rglob("*.sql")))
    return {
        path.stem: prepend_ctes(path.read_text(), folders)
        for path in paths
        if path.parent.name != "terms"
    }


def prepend_ctes(statement: str, folders: Sequence[Path] = (SQL_FOLDER,)) -> str:
    """Prepend the shared CTEs that `statement` depends on, in dependency order."""
    ctes = {
        path.stem: path.read_text()
        for folder in folders
        for path in folder.glob("terms/*.sql")
    }

    def find_referenced_ctes(sql: str) -> list[str]:
        return sorted(set(re.findall(r"\b(?:FROM|JOIN) (\w+)", sql)) & set(ctes))

    dependencies: dict[str, list[str]] = {}
    pending = find_referenced_ctes(statement)
    while pending:
        name = pending.pop()
        if name not in dependencies:
            dependencies[name] = find_referenced_ctes(ctes[name])
            pending += dependencies[name]
    if not dependencies:
        return statement
    definitions = (
        f"{name} AS (\n{ctes[name]})"
        for name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(definitions) + f"\nSELECT * FROM (\n{statement})"
