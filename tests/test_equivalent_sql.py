"""Every job that has equivalent SQL gives the same rows as DuckDB on the same tables."""

import os

import pytest

from agripanel.plans import exploration, figures, modeling, outlier_jobs, quality, reports, requests, training_views
from agripanel.plans.sql_statements import EQUIVALENT_SQL
from tests.compare import diff_rows, duckdb_rows

MODULES = [quality, exploration, outlier_jobs, training_views, modeling, reports, figures, requests]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(EQUIVALENT_SQL))
def test_matches_equivalent_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    got = [tuple(r) for r in job(name)(spark, data_dir).collect()]
    _, want = duckdb_rows(data_dir, EQUIVALENT_SQL[name])
    problem = diff_rows(got, want)
    assert problem is None, f"{name} on {folder}: {problem}"
