"""Test that every job with an equivalent SQL query returns exactly the same result as that query in DuckDB."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from mirrorlog.jobs import JOBS, equivalent_sql
from tests.comparing import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if equivalent_sql(job)]


@pytest.fixture(scope="module")
def comparisons(request: pytest.FixtureRequest, setting) -> Iterator[dict[str, Future]]:
    """Run the selected jobs concurrently, since running them serially on such small tables leaves most cores idle."""
    spark, data_dir = setting

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, data_dir), equivalent_sql(JOBS[name]), data_dir
        )

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(compare_with_sql, name)
        for name in dict.fromkeys(selected_jobs)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "change_event_export",
        "filtered_sync",
        "maintained_bill_lines",
        "version_history",
    ],
)
def test_job_resumes_incrementally_from_existing_workspace(
    spark, small_dir, tmp_path, name
):
    first_run_filter = pc.field("raw_start_lsn") <= bytes.fromhex(
        "000200a0000000000000"
    )
    for path in Path(small_dir).glob("*.parquet"):
        rows = pq.read_table(
            path, filters=first_run_filter if path.stem.endswith("_changes") else None
        )
        pq.write_table(rows, tmp_path / path.name)
    job = JOBS[name]
    workspace = tmp_path / "workspace"
    job(spark, str(tmp_path), workspace=str(workspace))
    initial_commits = set(workspace.rglob("versions/*.json"))

    assert_matches_sql(
        job(spark, small_dir, workspace=str(workspace)), equivalent_sql(job), small_dir
    )
    tables = {commit.parent for commit in initial_commits}
    assert len(set(workspace.rglob("versions/*.json")) - initial_commits) == len(tables)


def test_every_job_has_docstring_and_requires_only_spark_and_data_dir():
    for name, job in JOBS.items():
        assert job.__doc__, name
        inspect.signature(job).bind("spark", "data_dir")
