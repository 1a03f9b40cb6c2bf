"""Reference DuckDB queries over the raw tables that define the expected output of each exact job.

The files in ``sql/`` are an independent specification that the jobs are tested against. A query
declares its dependencies on other queries with a ``-- uses: a, b`` line.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(job_name: str) -> str:
    """Return the self-contained reference SQL for the given job."""
    return prepend_ctes(_read_sql(job_name))


def prepend_ctes(sql: str) -> str:
    """Prepend the query's direct and transitive dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(query: str) -> None:
        for name in (
            name for line in _USES_PATTERN.findall(query) for name in line.split(", ")
        ):
            if name not in ctes:
                resolve_dependencies(_read_sql(name))
                ctes[name] = f"{name} AS MATERIALIZED (\n{_read_sql(name)})"

    resolve_dependencies(sql)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{sql}\n)" if ctes else sql
    )


def _read_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
