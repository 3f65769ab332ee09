"""Each job agrees with its DuckDB reference query, row for row."""

import os

import pytest
from compare import compare_job

from lifemart import jobs
from lifemart.plans import sql as refsql

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", refsql.names())
def test_job_matches_reference(spark, data_dir, name, folder):
    root = data_dir / folder
    if not root.exists():
        root = data_dir.parent / folder
    if not root.exists():
        pytest.skip(f"no {folder} data")
    problem = compare_job(spark, getattr(jobs, name), refsql.reference_sql(name), os.fspath(root))
    assert problem == "", problem
