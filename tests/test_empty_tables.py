"""Check that jobs without a reference SQL query still run on empty input tables."""

import pytest

from tests.support import CLOSING_JOBS, SQL_FILES

PER_TABLE_SUMMARY_JOBS = {"extract_tables", "check_star_integrity", "reporting_run"}
JOBS_WITH_OTHER_INPUTS = {"extract_codes"}
JOBS = sorted(
    CLOSING_JOBS.keys()
    - SQL_FILES.keys()
    - PER_TABLE_SUMMARY_JOBS
    - JOBS_WITH_OTHER_INPUTS
)


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_produces_empty_output(spark, export, job):
    assert CLOSING_JOBS[job](spark, export()).collect() == []
