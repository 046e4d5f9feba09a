"""Reference SQL definitions of the job results, in the DuckDB dialect.

Each ``.sql`` file alongside the jobs defines one result in terms of the raw tables and the other files, and is written
for clarity rather than scale. They serve as documentation, and the tests validate the jobs against them.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def list_definitions() -> list[str]:
    """Return the names of all SQL definitions."""
    return list(_load_sql_statements())


def build_definition_query(name: str) -> str:
    """Build a self-contained query over the raw tables, with the definition and its dependencies as CTEs."""
    statements = _load_sql_statements()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in statements and cte_name not in ctes:
            for dependency in re.findall(
                r"\b(?:FROM|JOIN)\s+(\w+)", statements[cte_name]
            ):
                add_cte(dependency)
            ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{statements[cte_name]})"

    if name not in statements:
        raise KeyError(f"No SQL definition of {name}")
    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
