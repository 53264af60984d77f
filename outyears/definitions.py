"""Reference definitions of the jobs in plain DuckDB SQL, not optimized for scale.

The statements live in the ``sql`` directories next to the jobs and read the input tables by name.
Tests compare each job's output with its reference query. A ``-- uses: a, b`` line declares a
statement's dependencies on other statements.
"""

import re
from functools import cache
from importlib.resources import files

LEDGER_PACKAGES = ("outyears.plans", "outyears.streaming")


def has_sql_definition(name: str, packages: tuple[str, ...] = LEDGER_PACKAGES) -> bool:
    return name in _load_sql_statements(packages)


def build_sql_definition(name: str, packages: tuple[str, ...] = LEDGER_PACKAGES) -> str:
    """Build a self-contained query for the named job, with its dependencies inlined as CTEs."""
    statements = _load_sql_statements(packages)
    ctes = ",\n".join(
        f"{cte} AS (\n{statements[cte]})"
        for cte in _resolve_dependencies(name, statements)
    )
    return f"WITH RECURSIVE {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, statements: dict[str, str]) -> list[str]:
    """Return a statement's transitive dependencies in topological order, followed by ``name``."""
    uses_match = re.search(r"^-- uses: (.+)$", statements[name], re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            [
                *(
                    cte
                    for dep in direct_deps
                    for cte in _resolve_dependencies(dep, statements)
                ),
                name,
            ]
        )
    )


@cache
def _load_sql_statements(packages: tuple[str, ...]) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in packages
        for file in files(package).joinpath("sql").iterdir()
    }
