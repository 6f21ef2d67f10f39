"""DuckDB SQL reference implementations of the jobs, used to verify their results independently.

Each package stores these statements in its `sql` folder, one file per result. A statement can reference any other
by file name, and the data folder's tables by table name. They are test-only and aren't part of a built package.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


@cache
def _texts() -> dict[str, str]:
    folders = (package / "sql" for package in resources.files("carestrata").iterdir())
    files = (file for folder in folders if folder.is_dir() for file in folder.iterdir())
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def get_statement_names() -> set[str]:
    return set(_texts())


def build_statement(name: str) -> str:
    """Build a runnable query for the named statement, with its dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_texts()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    references = (
        table
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _texts()[name])
        if table in _texts()
    )
    return list(
        dict.fromkeys(
            [
                *(
                    dependency
                    for ref in references
                    for dependency in _resolve_dependencies(ref)
                ),
                name,
            ]
        )
    )
