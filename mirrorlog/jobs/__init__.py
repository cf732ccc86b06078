"""Built-in jobs for a restaurant chain's two databases.

Each job takes `(spark, data_dir)`, has defaults for any other parameters, and returns a DataFrame. Jobs that write
tables use a new directory under `spark.checkpoint.dir`. Many also accept a `workspace` to use instead, in which case
replicas and maintained tables resume from the previous run. Jobs that read to the end of a change feed,
rather than the end of the commit log, assume the feed is complete up to its last change.

If a job can be expressed as a single SQL query, that query is stored next to the job's module as `<job>.sql`, in
DuckDB's dialect, and the tests compare their results.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from mirrorlog.jobs import (
    audit,
    exports,
    history,
    lineage,
    models,
    monitoring,
    replication,
    steps,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = (
    steps,
    replication,
    exports,
    streams,
    history,
    audit,
    monitoring,
    lineage,
    models,
)

JOBS: dict[str, Job] = {
    name: getattr(package, name)
    for package in _JOB_PACKAGES
    for name in package.__all__
}


def equivalent_sql(job: Job) -> str | None:
    """Return the SQL query equivalent to `job` with its default parameters, or None if there is none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not path.exists():
        return None
    shared_ctes = Path(__file__).with_name("chain.sql").read_text()
    return f"{shared_ctes}SELECT * FROM (\n{path.read_text()})"
