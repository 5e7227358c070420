"""Check that every job with a reference SQL file returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cratehouse.session import changed_settings
from tests.support import (
    CLOSING_JOBS,
    FORCE_SHUFFLE_SETTINGS,
    SQL_FILES,
    assert_matches_sql,
    write_export,
)

# Results must not depend on session settings. This time zone has a DST gap in spring.
NON_DEFAULT_SETTINGS = {
    **FORCE_SHUFFLE_SETTINGS,
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.ansi.enabled": "false",
}


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def comparisons(request, spark, sample_data, messy, tmp_path_factory):
    """Run the selected comparisons concurrently on one export; return completed futures by job."""
    export = {
        "sample": str(sample_data / "sf0.001"),
        "messy": messy,
        "empty": write_export(tmp_path_factory.mktemp("empty")),
    }[request.param]
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if item.path == request.path
    }

    def compare(job: str) -> None:
        assert_matches_sql(CLOSING_JOBS[job](spark, export), job, export)

    settings = NON_DEFAULT_SETTINGS if request.param == "messy" else {}
    with changed_settings(spark, settings), ThreadPoolExecutor(max_workers=4) as pool:
        return {
            job: pool.submit(compare, job)
            for job in sorted(selected_jobs, reverse=True)
        }


@pytest.mark.parametrize("job", SQL_FILES)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
