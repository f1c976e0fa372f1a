"""How the daily fact is stored and kept up to date, and where local sessions write."""

from __future__ import annotations

import os
import subprocess
import sys

import pyarrow.parquet as pq
import pytest
from rawdata import frames, sub

from revspine.functions.sizing import partitions_for_rows
from revspine.plans.warehouse import PART_ROWS, Warehouse
from revspine.sources import sinks

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def files(path: str, by: str = "month") -> dict[str, set[str]]:
    """Data files per month, or per month and part."""
    found: dict[str, set[str]] = {}
    for folder, _, names in os.walk(path):
        keys = dict(x.split("=") for x in os.path.relpath(folder, path).split(os.sep) if "=" in x)
        if len(keys) == 2:
            found.setdefault(keys["month"] if by == "month" else f"{keys['month']}/{keys['part']}", set()).update(
                n for n in names if n.endswith(".parquet"))
    return found


def test_a_table_keeps_its_rows_until_the_new_version_is_written(spark, scratch_dir):
    """The second replacement fails while it writes; readers never notice."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS swap LOCATION '{scratch_dir}'")
    old = spark.range(10).selectExpr("id", "cast(id % 2 as string) as month", "'0-of-1' as part")
    sinks.switch_table(spark, "swap.t", sinks.write_version(old, scratch_dir, sinks.FACT_FOLDERS), {"id": "The row's 'number'"})
    reading = spark.table("swap.t")
    assert reading.count() == 10 and reading.schema["id"].metadata["comment"] == "The row's 'number'"
    with pytest.raises(Exception, match="made to fail"):
        sinks.refresh_raw_tables(spark, {"t": old.selectExpr("id", "raise_error('made to fail') as month")}, "swap", scratch_dir)
    assert spark.table("swap.t").count() == 10
    new = spark.range(25).selectExpr("id", "cast(id % 3 as string) as month", "'0-of-1' as part")
    sinks.switch_table(spark, "swap.t", sinks.write_version(new, scratch_dir, sinks.FACT_FOLDERS), {"id": "The row's 'number'"})
    assert spark.table("swap.t").count() == 25 and spark.table("swap.t").where("month = '2'").count() == 8
    assert reading.count() == 10


def test_quick_start_runs_without_a_checkpoint_folder(data_root, scratch_dir):
    """A fresh process with an empty Spark configuration, as a new user has it."""
    code = f"""
from revspine.operators import metrics
from revspine.plans.warehouse import Warehouse
from revspine.session import local_session
wh = Warehouse.from_path(local_session(2), {os.path.join(data_root, "sf0.001")!r})
print("months", metrics.mrr_bridge(wh.mrr_movements_prior_close).count())
"""
    env = {k: v for k, v in os.environ.items() if not k.startswith("PYSPARK")} | {"SPARK_CONF_DIR": scratch_dir, "PYTHONPATH": ROOT}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0 and "months" in done.stdout, done.stderr[-2000:]


def test_months_are_named_before_days_are_made(spark):
    """Naming the folder of every day row and sorting by it took longer than writing the rows."""
    raw = frames(spark, raw_subscriptions=[sub("S1", "2025-01-01", cpe="2025-04-30")])
    text = Warehouse(spark, raw).fact_by_month._jdf.queryExecution().optimizedPlan().toString()
    assert text.index("sequence(lo") < text.index("RepartitionByExpression") < text.index("date_format")
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 0


def test_days_of_a_subscription_lie_together(spark, scratch_dir):
    """Rows written folder by folder, without bounds that skip nothing, take less time to write."""
    subs = [sub(f"S{i:02}", "2025-01-01", cpe="2025-03-31", cust=f"C{i}") for i in range(40)]
    fact = Warehouse(spark, frames(spark, raw_subscriptions=subs[::2] + subs[1::2])).fact_by_month
    sinks.store_fact(fact, os.path.join(scratch_dir, "fact"))
    version = sinks.write_mart(fact, "fct_mrr_daily", scratch_dir)
    stored = [os.path.join(folder, n) for top in (os.path.join(scratch_dir, "fact"), version.path)
              for folder, _, names in os.walk(top) for n in names if n.endswith(".parquet")]
    assert stored
    for file in stored:
        data = pq.ParquetFile(file)
        ids = data.read(["subscription_id"])["subscription_id"].to_pylist()
        assert ids == sorted(ids)
        bounds = {c.path_in_schema: c.is_stats_set and c.statistics.has_min_max for c in map(data.metadata.row_group(0).column, range(6))}
        assert {c for c, known in bounds.items() if known} == {"date_day", "subscription_id", "mrr"}


def test_large_facts_are_written_by_many_tasks(spark):
    few = spark.range(1)
    assert partitions_for_rows(few, 4_000_000_000, PART_ROWS) == 4_000_000_000 // PART_ROWS
