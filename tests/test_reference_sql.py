"""Every query with reference SQL equals an independent DuckDB evaluation of
that SQL over the same raw tables -- on the small tables and on the copy
with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from compare import compare, duckdb_frame
from shelfwise import jobs
from shelfwise.plans.lake import Lake
from shelfwise.plans.oracle import available, reference_sql

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_small(spark, small_dir, name):
    errs = compare(getattr(jobs, name)(spark, small_dir), duckdb_frame(reference_sql(name), small_dir))
    assert not errs, "\n".join(errs)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd_rows(spark, odd_dir, name):
    errs = compare(getattr(jobs, name)(spark, odd_dir), duckdb_frame(reference_sql(name), odd_dir))
    assert not errs, "\n".join(errs)
