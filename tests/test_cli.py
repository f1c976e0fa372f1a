"""The command-line runner lists jobs and stores a job's result."""

from __future__ import annotations

import os

import pytest

from revspine.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert len(available_jobs()) >= 85
    assert all(name in out for name in ("mrr_bridge_prior_close", "build_warehouse", "stream_event_ingest"))


def test_runs_a_job_and_stores_it(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "bridge")
    assert main(["mrr_bridge_prior_close", os.path.join(data_root, "sf0.001"), out]) == 0
    stored = spark.read.parquet(out)
    assert stored.count() > 0 and stored.columns[0] == "month"


def test_a_job_takes_its_own_parameters(spark, data_root, scratch_dir):
    source, out = os.path.join(data_root, "sf0.001"), os.path.join(scratch_dir, "days")
    assert main(["active_days", source, out, "--set", "start=2025-03-01", "--set", "end=2025-03-10"]) == 0
    assert spark.read.parquet(out).groupBy("subscription_id").sum("days").agg({"sum(days)": "max"}).first()[0] == 10
    with pytest.raises(SystemExit):
        main(["active_days", source, out, "--set", "day=2025-03-01"])
