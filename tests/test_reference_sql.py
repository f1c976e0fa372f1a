"""Every query with reference SQL gives the same multiset of rows in Spark and DuckDB."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck, rows_of_spark, rows_of_sql
from revspine.operators.reference_sql import ORACLE_SQL
from revspine.plans import jobs

NAMES = sorted(ORACLE_SQL)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, dataset, name):
    path, con = dataset
    cols, got = rows_of_spark(getattr(jobs, name)(spark, path))
    want = rows_of_sql(con, ORACLE_SQL[name], cols)
    assert got == want, diff(got, want)
