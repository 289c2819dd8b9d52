"""Every named job against its reference SQL, on the sf0.01 tables and the odd tables."""

import pytest

from clipyard.plans import jobs
from clipyard.plans import sql as reference_sql
from tests.oracle import compare

BATCH_JOBS = [n for n in reference_sql.names() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", BATCH_JOBS)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    ok, message = compare(getattr(jobs, name)(spark, folder), folder, reference_sql.load(name))
    assert ok, f"{name} on {folder}: {message}"
