"""Stored outputs: lossless CSV round trip, idempotent reruns, incremental merge, quarantine."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from revspine.sources.raw import read_raw, read_raw_csv

FACT = ["date_day", "subscription_id", "customer_id", "plan_id", "daily_status", "mrr"]


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_csv_ingest_fails_on_unparsable_value(spark, data_root, scratch_dir):
    from revspine.sources.raw import read_raw_csv
    folder = os.path.join(scratch_dir, "raw_plans")
    os.makedirs(folder)
    # A made-up plan row whose period length is not a number.
    with open(os.path.join(folder, "part-0.csv"), "w") as f:
        f.write("plan_id,plan_name,currency,billing_period_months,price_per_period,mrr_equivalent,is_active\n")
        f.write("P1,Plan,EUR,twelve,10.00,10.00,true\n")
    with pytest.raises(Exception):
        read_raw_csv(spark, scratch_dir, "raw_plans").collect()


def test_parquet_with_wrong_types_is_refused(spark, scratch_dir):
    # A made-up plans file whose price column is text.
    spark.createDataFrame([("P1", "Plan", "EUR", 1, "10.00", "10.00", True)],
                          "plan_id string, plan_name string, currency string, billing_period_months int, "
                          "price_per_period string, mrr_equivalent string, is_active boolean") \
        .write.parquet(os.path.join(scratch_dir, "raw_plans.parquet"))
    with pytest.raises(ValueError):
        read_raw(spark, scratch_dir, "raw_plans")
