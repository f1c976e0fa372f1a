"""Releasing new versions of the marts: readers get a mart only if it passes its tests."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspine.functions.copies import in_slots, mark_repeats, slots_of
from revspine.plans.build import STAR_TABLES
from revspine.plans.declared_tests import DAY_STATUS, EVENT_TYPE, LINE_TYPE
from revspine.plans.warehouse import Warehouse
from revspine.sources.sinks import store, switch_table, write_mart


class Rules(NamedTuple):
    """What every row of a mart must keep to; ``parents`` names the dimension and column that hold a value."""

    key: list[str]
    never_null: list[str] = []
    accepted: dict[str, list[str]] = {}
    never_negative: list[str] = []
    parents: dict[str, tuple[str, str]] = {}


RULES = {
    "dim_date": Rules(["date_day"]),
    "dim_customer": Rules(["customer_id"]),
    "dim_plan": Rules(["plan_id"]),
    "dim_subscription": Rules(["subscription_id"], accepted={"current_status": DAY_STATUS}, parents={
        "current_plan_id": ("dim_plan", "plan_id"), "customer_id": ("dim_customer", "customer_id")}),
    "fct_mrr_daily": Rules(
        ["subscription_id", "date_day"], ["date_day", "subscription_id", "customer_id", "plan_id", "daily_status", "mrr"],
        {"daily_status": DAY_STATUS}, ["mrr"],
        {"plan_id": ("dim_plan", "plan_id"), "subscription_id": ("dim_subscription", "subscription_id")}),
    "fct_subscription_events": Rules(["event_id"], ["occurred_at"], {"event_type": [*EVENT_TYPE, "renewed"]}, parents={
        "subscription_id": ("dim_subscription", "subscription_id")}),
    "fct_invoice_lines": Rules(["invoice_line_id"], ["amount"], {"line_type": LINE_TYPE}, parents={
        "plan_id": ("dim_plan", "plan_id")}),
}


def count_failing(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """``model, row_count, failing_rows`` of one mart; a row that breaks several rules counts once.

    Rows whose key may repeat or whose parent may be missing are marked where they lie.
    Only these are shuffled, to be grouped by key and looked up; the others are counted at once.
    """
    rules, df, failing = RULES[name], tables[name], F.lit(False)
    for column in rules.never_null:
        failing = failing | F.col(column).isNull()
    for column, values in rules.accepted.items():
        failing = failing | F.coalesce(~F.col(column).isin(values), F.lit(False))
    for column in rules.never_negative:
        failing = failing | F.coalesce(F.col(column) < 0, F.lit(False))
    marked, doubtful, orphans = mark_repeats(df, rules.key), F.col("_again"), {}
    for column, (parent, key) in rules.parents.items():
        keys = tables[parent].select(F.col(key).alias(column))
        orphans[column] = df.select(column).distinct().join(keys, column, "left_anti").where(F.col(column).isNotNull())
        marked = in_slots(marked, F.xxhash64(column), slots_of(orphans[column].select(F.xxhash64(column).alias("hash"))), f"_{column}")
        doubtful = doubtful | F.col(f"_{column}")
    plain = marked.where(~doubtful).agg(F.count("*").alias("n"), F.count_if(failing).alias("failing"))
    looked_up = marked.where(doubtful)
    for column, missing in orphans.items():
        looked_up = looked_up.join(missing.withColumn(f"orphan_{column}", F.lit(True)), column, "left")
        failing = failing | F.col(f"orphan_{column}").isNotNull()
    keyed = looked_up.groupBy(*rules.key).agg(F.count("*").alias("n"), F.count_if(failing).alias("failing")).select(
        "n", F.when(F.col("n") > 1, F.col("n")).otherwise(F.col("failing")).alias("failing"))
    return plain.unionByName(keyed).agg(F.sum("n").alias("row_count"), F.sum("failing").alias("failing_rows")).select(
        F.lit(name).alias("model"), "row_count", "failing_rows")


def release_marts(wh: Warehouse, out_dir: str, namespace: str = "marts") -> DataFrame:
    """Build the seven marts anew, test them, and switch readers to those without a failing row.

    The others keep the version that readers had. Parents are the new versions,
    released or not. Returns ``model, row_count, failing_rows, released``.
    """
    spark = wh.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{out_dir}'")
    versions = {name: write_mart(wh.fact_by_month if name == "fct_mrr_daily" else wh.model(name), name, out_dir)
                for name in STAR_TABLES}
    tables = {name: version.read(spark) for name, version in versions.items()}
    parts = [count_failing(tables, name) for name in STAR_TABLES]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    report = store(report.withColumn("released", F.col("failing_rows") == 0), f"{out_dir}/release_report")
    for row in report.where("released").collect():
        switch_table(spark, f"{namespace}.{row['model']}", versions[row["model"]])
    return report
