"""Runnable jobs.  Each job is ``job(spark, data_dir) -> DataFrame``.

Where a job's result can be stated in plain SQL, the statement sits beside
the job as ``<job>.sql`` and is used by the tests as an independent check:
it runs in DuckDB over the same Parquet tables, registered as views under
their table names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    """The SQL statement that states what ``job`` returns."""
    return resources.files(__name__).joinpath(f"{job}.sql").read_text()


def jobs_with_sql() -> list[str]:
    """Names of the jobs that have a SQL statement beside them."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
