"""Each job's expected output, specified independently in DuckDB SQL over the tables in a data directory.

``sql/NAME.sql`` specifies the job of that name. A file's ``-- uses:`` line lists its dependencies: other files that
it queries as tables. Dependencies that are not jobs themselves are stored in ``sql/shared``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def list_jobs_with_specification() -> list[str]:
    """Return the sorted names of jobs that have a SQL specification."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def _resolve_dependencies(name: str, ctes: dict[str, str]) -> None:
    job_path = _SQL_DIR / f"{name}.sql"
    sql = (
        job_path if job_path.is_file() else _SQL_DIR / "shared" / f"{name}.sql"
    ).read_text(encoding="utf-8")
    for dependencies in _USES_PATTERN.findall(sql):
        for dependency in dependencies.split(", "):
            if dependency not in ctes:
                _resolve_dependencies(dependency, ctes)
    ctes[name] = sql


def build_specification_sql(name: str) -> str:
    """Build a job's specification as a single SQL statement, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}
    _resolve_dependencies(name, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
