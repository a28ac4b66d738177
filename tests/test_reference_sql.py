"""Every job with reference SQL returns exactly the rows of that SQL."""

from __future__ import annotations

import os

import pytest

from tagtide.plans import catalog
from tagtide.plans.reference import reference_names, reference_sql
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [n for n in reference_names() if n in catalog.JOBS])
def test_job_matches_reference_sql(spark, data_dir, tables, name):
    tables_dir = os.path.join(data_dir, tables)
    got = catalog.JOBS[name](spark, tables_dir)
    want = duckdb_rows(tables_dir, reference_sql(name))
    assert sorted(got.columns) == sorted(want.columns)
    assert_same_rows(got, want, got.columns)
