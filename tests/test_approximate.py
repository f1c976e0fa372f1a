"""Approximate queries checked against brute-force exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from revspine.plans import jobs
from revspine.plans.warehouse import Warehouse


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_paying_customers_within_bounds(spark, data_root, dataset):
    path = os.path.join(data_root, dataset)
    approx = jobs.approx_paying_customers_daily(spark, path)
    fact = Warehouse.from_path(spark, path).fct_mrr_daily
    exact = fact.groupBy("date_day").agg(
        F.countDistinct(F.when(F.col("mrr") > 0, F.col("customer_id"))).alias("exact"),
        F.sum("mrr").alias("total")).where("exact > 0")
    rows = approx.join(exact, "date_day", "full").collect()
    assert rows
    for r in rows:
        assert r.paying_customers_approx is not None and r.exact is not None
        if r.exact < 100:
            assert r.paying_customers_approx == r.exact
        else:
            assert abs(r.paying_customers_approx - r.exact) <= 0.05 * r.exact
        assert r.total_mrr == r.total


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_payment_delay_quantiles_rank_error(spark, data_root, dataset):
    path = os.path.join(data_root, dataset)
    got = {r.month: r for r in jobs.payment_delay_quantiles(spark, path).collect()}
    inv = Warehouse.from_path(spark, path).stg_invoices.where(
        "invoice_status = 'paid' AND paid_at IS NOT NULL").select(
        F.trunc(F.to_date("issued_at"), "month").alias("month"), "days_to_payment").collect()
    by_month: dict = {}
    for r in inv:
        by_month.setdefault(r.month, []).append(r.days_to_payment)
    assert set(by_month) == set(got)
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        assert got[month].paid_invoices == n
        for q, v in ((0.5, got[month].p50_days), (0.9, got[month].p90_days), (0.99, got[month].p99_days)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (month, q, v)
            assert min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1), (month, q, v)
