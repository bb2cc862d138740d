"""Registry of jobs and their reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from hustings.plans import (
    editing,
    first_round,
    ingest,
    over_time,
    pollsters,
    programmes,
    runoff,
    views,
)
from hustings.streaming import jobs as streams

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    first_round,
    over_time,
    pollsters,
    runoff,
    programmes,
    views,
    editing,
    ingest,
    streams,
)


def get_jobs() -> dict[str, Job]:
    """Return the public functions of the job modules by name, in definition order."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def with_shared_ctes(query: str) -> str:
    """Combine a query with the shared CTEs, such as ``readings``, into a single statement."""
    ctes = (resources.files("hustings.plans") / "sql" / "shared_terms.sql").read_text(
        "utf-8"
    )
    return f"{ctes}SELECT * FROM (\n{query})"


def read_job_sql(job: Job) -> str | None:
    """Read the SQL file named after a job, if any. Estimation and model-fitting jobs have none."""
    package = job.__module__.rpartition(".")[0]
    sql_file = package and resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file and sql_file.is_file() else None


def build_reference_sql(job: Job) -> str | None:
    """Build the full DuckDB query for a job's result, over views named after the input tables.

    The query is written for clarity rather than scale. Tests compare the job's output against it.
    """
    sql = read_job_sql(job)
    return sql and with_shared_ctes(sql)


def get_job_options(job: Job) -> dict[str, object]:
    """Return a job's parameters and their defaults, excluding the session and data directory."""
    _, _, *parameters = inspect.signature(job).parameters.values()
    return {parameter.name: parameter.default for parameter in parameters}
