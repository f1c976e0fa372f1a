"""Every job runs on six empty raw tables and returns no rows where none are due."""

from __future__ import annotations

import inspect
import os

import pytest

from revspine.plans import jobs
from revspine.schemas import RAW_SCHEMAS

JOBS = sorted(name for name, fn in vars(jobs).items()
              if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__)

# Jobs that report on the calendar or on tables and rules, so they have rows even without data.
ALWAYS_ROWS = {"date_spine", "dim_date", "mrr_trend", "quality_report", "ingest_raw_tables", "export_raw_csv",
               "build_star_schema", "build_warehouse", "release_marts", "run_warehouse_tests", "committed_mrr_outlook",
               "publish_catalog"}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("empty"))
    for table, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(out, table + ".parquet"))
    return out


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty_dir, name):
    rows = getattr(jobs, name)(spark, empty_dir).count()
    assert rows == 0 or name in ALWAYS_ROWS
