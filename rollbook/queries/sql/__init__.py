"""Reference implementations of the queries in plain DuckDB SQL.

Each query's SQL file is named after the query and stored next to its code; shared statements are in this package.
The SQL favours obvious correctness over speed, and the tests compare query results against it. Each statement
reads the census tables through views of the same names, and declares its dependencies on other statements
in a first-line directive such as ``-- uses: a, b``.
"""

from functools import cache
from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of all statements, including those used only as dependencies."""
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a standalone SQL statement with all its dependencies included as common table expressions."""
    ctes = (
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return "WITH RECURSIVE " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    header = _load_sql_files()[name].splitlines()[0]
    deps = (
        header.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        if header.startswith(_USES_DIRECTIVE)
        else []
    )
    return [*(cte for dep in deps for cte in _resolve_dependencies(dep)), name]


@cache
def _load_sql_files() -> dict[str, str]:
    subdirs = (entry for entry in files("rollbook.queries").iterdir() if entry.is_dir())
    sql_files = (
        file
        for subdir in subdirs
        for file in subdir.iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
