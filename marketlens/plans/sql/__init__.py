"""Reference queries that define each job's expected output in DuckDB SQL over the input tables.

The queries favour readability over scalability. They document the business rules, and the tests compare each
job with the query of the same name. A query declares its dependencies on other queries in a `-- uses:` line.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_definition(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def load_definition(name: str) -> str:
    """Load the named query as self-contained SQL, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    queries = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            queries |= _resolve_dependencies(dependency)
    return queries | {name: sql}
