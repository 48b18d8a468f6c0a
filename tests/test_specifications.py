"""Test that every job with a SQL specification returns exactly the specified rows, even on dirty data."""

import pytest

from tests.support import assert_matches_specification
from waveloom.jobs.registry import discover_jobs
from waveloom.jobs.specifications import list_jobs_with_specification


@pytest.mark.parametrize("name", list_jobs_with_specification())
def test_job_matches_specification(spark, messy_data, name):
    assert_matches_specification(
        discover_jobs()[name](spark, messy_data), name, messy_data
    )
