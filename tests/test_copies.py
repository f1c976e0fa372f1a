"""Copies are dropped exactly, and rows that repeat nothing are not shuffled."""

from __future__ import annotations

import os

import pytest
from compare import diff, rows_of_spark

from revspine.functions import copies
from revspine.sources.raw import read_raw


@pytest.mark.parametrize("slots", [copies.SLOTS, 64, 1])
@pytest.mark.parametrize("table, key", [("raw_subscription_events", "event_id"), ("raw_invoice_lines", "invoice_line_id")])
def test_each_row_stays_once(spark, data_root, monkeypatch, slots, table, key):
    """Also where many keys share a slot."""
    monkeypatch.setattr(copies, "SLOTS", slots)
    raw = read_raw(spark, os.path.join(data_root, "odd"), table)
    got, want = (rows_of_spark(df)[1] for df in (copies.drop_copies(raw, key), raw.distinct()))
    assert got == want, diff(got, want)


def test_only_slots_of_repeated_keys_are_marked(spark):
    rows = spark.createDataFrame([(f"E{i % 990}", "x" * 10) for i in range(1000)], "id string, text string")
    marked = copies.repeated_slots(rows, "id").selectExpr("sum(bit_count(bits))").first()[0]
    assert marked == 10
    assert copies.repeated_slots(rows.dropDuplicates(), "id").count() == 0


def test_whole_rows_move_only_after_the_slots_were_looked_up(spark):
    rows = spark.range(1000).selectExpr("cast(id as string) as id", "repeat('x', 50) as text")
    found = copies.drop_copies(rows, "id")
    assert found.count() == 1000
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    passing, compared = plan.split("Aggregate [id")[0], plan.split("Aggregate [id")[1]
    assert "Union" in passing and "getbit" in compared


def test_days_are_marked_only_in_months_with_a_repeated_day(spark):
    """Sixty days of a made-up subscription, of which 3 February is there twice."""
    from revspine.functions.copies import mark_repeats
    days = spark.range(60).union(spark.range(33, 34)).selectExpr("'S1' AS subscription_id", "date_add(date'2025-01-01', int(id)) AS date_day")
    marked = mark_repeats(days, ["subscription_id", "date_day"]).where("_again")
    assert marked.count() == 29 and marked.where("month(date_day) <> 2").count() == 0
