"""Reference DuckDB SQL queries that define each deterministic job's expected output from the input tables.

The queries favour clarity over speed and serve as an independent check of the Spark jobs. A file may start
with ``-- uses: a, b`` to include other files as common table expressions (CTEs).
"""

import re
from importlib.resources import files

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions, including helper queries that are not jobs."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def definition(name: str) -> str:
    """Load the named SQL file as a self-contained statement with its dependencies inlined."""
    return with_definitions(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def with_definitions(statement: str) -> str:
    """Prepend the ``-- uses:`` dependencies of ``statement`` as CTEs. ``alias = file`` sets a CTE's name."""
    uses_match = _USES.search(statement)
    if uses_match is None:
        return statement
    dependencies = [
        entry.strip().partition(" = ") for entry in uses_match[1].split(",")
    ]
    ctes = ",\n".join(
        f"{alias} AS (\n{definition(name or alias)})" for alias, _, name in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"
