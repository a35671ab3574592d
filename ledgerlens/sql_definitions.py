"""Reference SQL definitions of each exact result, in DuckDB's dialect.

The files in the ``sql`` folders define each query's expected output as simply as possible, using
whole-partition windows and pairwise joins that would not scale. The tests compare the Spark code
against them. A file may reference the input tables, and any other file's result by its file name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("**/sql/*.sql")
    }


def _find_dependencies(statement: str) -> list[str]:
    return sorted(set(_TABLE_NAME_PATTERN.findall(statement)) & set(_load_statements()))


def has_definition(name: str) -> bool:
    """Return whether the named result has a SQL definition."""
    return name in _load_statements()


def build_query(name: str) -> str:
    """Return one self-contained statement that computes the named result from the input tables."""
    return prepend_ctes(_load_statements()[name])


def prepend_ctes(statement: str) -> str:
    """Prepend the transitive dependencies of ``statement`` as CTEs, in topological order."""
    dependencies: dict[str, list[str]] = {}
    pending = _find_dependencies(statement)
    while pending:
        name = pending.pop()
        dependencies[name] = _find_dependencies(_load_statements()[name])
        pending += [dep for dep in dependencies[name] if dep not in dependencies]
    sorted_names = TopologicalSorter(dependencies).static_order()
    ctes = [f"{name} AS (\n{_load_statements()[name]})" for name in sorted_names]
    return (
        "WITH "
        + ",\n".join([*ctes, f"result AS (\n{statement})"])
        + "\nSELECT * FROM result"
    )
