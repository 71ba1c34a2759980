"""Reference DuckDB SQL statements that define each job's expected output from the raw tables.

The tests compare the Spark jobs against these statements. A statement can reference any other by
its file name.
"""

import re
from graphlib import TopologicalSorter
from importlib import resources

TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def resolve_statement_dependencies(name: str) -> dict[str, str]:
    """Return the SQL for a statement and its transitive dependencies, in topological order."""
    known_names = set(list_statement_names())
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        statement = pending.pop()
        sql_by_name[statement] = (
            resources.files(__name__) / f"{statement}.sql"
        ).read_text(encoding="utf-8")
        dependencies[statement] = sorted(
            known_names.intersection(
                TABLE_REFERENCE_PATTERN.findall(sql_by_name[statement])
            )
        )
        pending += [
            dependency
            for dependency in dependencies[statement]
            if dependency not in sql_by_name
        ]
    return {
        statement: sql_by_name[statement]
        for statement in TopologicalSorter(dependencies).static_order()
    }


def build_standalone_sql(name: str) -> str:
    """Build a single query over the raw tables, inlining the statement's dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in resolve_statement_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
