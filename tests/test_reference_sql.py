"""Every job with a reference SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from ledgerloom.plans import jobs, reference_sql

JOB_FOR = {"route_outputs": jobs.route_outputs_job}


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_matches_reference_sql_small(spark, small_tables, name):
    job = JOB_FOR.get(name) or getattr(jobs, name)
    assert_same_rows(job(spark, small_tables), small_tables, reference_sql.QUERIES[name])


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_matches_reference_sql_odd_rows(spark, odd_tables, name):
    job = JOB_FOR.get(name) or getattr(jobs, name)
    assert_same_rows(job(spark, odd_tables), odd_tables, reference_sql.QUERIES[name])
