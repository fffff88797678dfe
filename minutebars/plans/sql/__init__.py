"""Reference DuckDB queries that define each job's expected output from the landed tables.

The queries share no code with the jobs and are not designed to scale. The tests compare the two.
``<job>.sql`` may reference the definitions in ``views/`` as if they were tables.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def _read_sql_files(directory) -> dict[str, str]:
    scripts = (entry for entry in directory.iterdir() if entry.name.endswith(".sql"))
    return {
        script.name.removesuffix(".sql"): script.read_text("utf-8")
        for script in scripts
    }


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(_read_sql_files(_SQL_DIR))


def get_job_sql(job_name: str) -> str:
    """Return a job's reference query, including the view definitions it needs to run."""
    return prepend_views((_SQL_DIR / f"{job_name}.sql").read_text("utf-8"))


def prepend_views(query: str) -> str:
    """Prepend the views referenced by ``query`` as CTEs, resolving them recursively."""
    tokens = set(re.findall(r"\w+", query))
    views = _read_sql_files(_SQL_DIR / "views")
    ctes = [
        f"{name} AS (\n{prepend_views(views[name])})"
        for name in sorted(views)
        if name in tokens
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})\n" if ctes else query
