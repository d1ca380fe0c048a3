"""Reference DuckDB SQL queries that define each job's expected output from the input tables.

The queries live in the ``sql`` directories next to the jobs. They operate cell by cell and are not optimized,
so they serve as a readable specification and an independent check of the Spark implementation.
"""

from importlib.resources import files

_SQL_DIRS = [files("verdigrid") / package / "sql" for package in ("plans", "streaming")]
_SHARED_SQL_NAME = "shared_relations"


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    names = {
        entry.name.removesuffix(".sql")
        for sql_dir in _SQL_DIRS
        for entry in sql_dir.iterdir()
    }
    return sorted(names - {_SHARED_SQL_NAME})


def get_job_sql(job_name: str) -> str:
    """Return the self-contained reference query for a job run with its default options."""
    return with_shared_relations(_read_sql(job_name))


def with_shared_relations(query: str) -> str:
    """Prepend the shared CTEs for merged cells, polygons and weather to a query."""
    return f"{_read_sql(_SHARED_SQL_NAME)}SELECT * FROM (\n{query})"


def _read_sql(name: str) -> str:
    return next(
        file for sql_dir in _SQL_DIRS if (file := sql_dir / f"{name}.sql").is_file()
    ).read_text("utf-8")
