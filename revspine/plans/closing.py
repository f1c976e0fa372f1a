"""Closing the MRR books: what was known at each month's end, kept for good, and later restatements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revspine.functions.columns import event_day, month_start, status_of_event
from revspine.functions.sizing import explode_partitions
from revspine.operators.temporal import _date
from revspine.schemas import MONEY
from revspine.sources.sinks import read_if_stored

SUB = "subscription_id"
BOOK_SCHEMA = "subscription_id string, status string, plan_id string, mrr decimal(18,2), month date"


def last_full_month(as_of) -> dt.date:
    """Last day of the last month that is over by the end of ``as_of``."""
    return (_date(as_of) + dt.timedelta(1)).replace(day=1) - dt.timedelta(1)


def month_books(events: DataFrame, plans: DataFrame, known_on: Column, as_of) -> DataFrame:
    """Status, plan and MRR of every subscription at each month's end, from the events known by then.

    An event counts from the month of ``known_on``. Per subscription and month only the
    last status and the last plan are kept, before anything is shuffled. Running maxima over
    the months carry them on, so the log is read once for all months.
    """
    kind, last = F.col("event_type"), month_start(F.lit(last_full_month(as_of)))
    names_plan = kind.isin("created", "plan_changed") & F.col("new_plan_id").isNotNull()
    dated = events.withColumn("day", event_day()).withColumn("month", month_start(known_on)).where(F.col("month") <= last)
    picked = dated.groupBy(SUB, "month").agg(
        F.max(F.struct("day", "event_id", status_of_event().alias("status"))).alias("state"),
        F.max(F.when(names_plan, F.struct("day", "occurred_at", "event_id", F.col("new_plan_id").alias("plan_id")))).alias("plan"))
    by_month = Window.partitionBy(SUB).orderBy("month")
    held = picked.select(
        SUB, F.max("state").over(by_month)["status"].alias("status"), F.max("plan").over(by_month)["plan_id"].alias("plan_id"),
        "month", F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last).alias("until"))
    price = F.when(F.col("status") == "active", F.greatest("mrr_equivalent", F.lit(0).cast(MONEY)))
    return held.join(plans.select("plan_id", "mrr_equivalent"), "plan_id", "left").select(
        SUB, "status", "plan_id", F.coalesce(price, F.lit(0)).cast(MONEY).alias("mrr"),
        F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month"))


def close_books(spark: SparkSession, path: str, events: DataFrame, plans: DataFrame, as_of) -> DataFrame:
    """Store the book of every month that is over and not closed yet; return all closed books.

    A book holds what was recorded by its month's end, one row per subscription. Months
    up to the last closed one are never written again, whatever arrives later.
    """
    recorded = F.coalesce(F.to_date("occurred_at"), F.col("effective_date"))
    books = month_books(events, plans, F.greatest(event_day(), recorded), as_of)
    closed = read_if_stored(spark, path, BOOK_SCHEMA).agg(F.max("month")).first()[0]
    if closed is not None:
        books = books.where(F.col("month") > F.lit(closed))
    # A month's rows go to a twelfth of the tasks: few files, and no month in one task.
    parts = max(1, explode_partitions(books) // 12)
    books.repartition("month", F.pmod(F.hash(SUB), F.lit(parts))).write.mode("append").partitionBy("month").parquet(path)
    return read_if_stored(spark, path, BOOK_SCHEMA)


def restatements(closed: DataFrame, events: DataFrame, plans: DataFrame, as_of) -> DataFrame:
    """Per month: MRR as closed, MRR by all that is known now, and how many subscriptions differ."""
    zero, last = F.lit(0).cast(MONEY), F.lit(last_full_month(as_of))
    now = month_books(events, plans, event_day(), as_of)
    both = closed.where("mrr > 0").select("month", SUB, F.col("mrr").alias("closed"), zero.alias("restated")).unionByName(
        now.where("mrr > 0").select("month", SUB, zero.alias("closed"), F.col("mrr").alias("restated")))
    sums = both.groupBy("month", SUB).agg(F.sum("closed").alias("closed"), F.sum("restated").alias("restated")).groupBy("month").agg(
        F.sum("closed").alias("closed"), F.sum("restated").alias("restated"), F.count_if(F.col("closed") != F.col("restated")).alias("differ"))
    first = events.agg(F.min(event_day()).alias("day")).where(F.col("day") <= last)
    months = first.select(F.explode(F.sequence(month_start("day"), month_start(last), F.expr("interval 1 month"))).alias("month"))
    closed_mrr, restated_mrr = [F.coalesce(c, zero).cast(MONEY) for c in ("closed", "restated")]
    return months.join(sums, "month", "left").select(
        "month", closed_mrr.alias("closed_mrr"), restated_mrr.alias("restated_mrr"),
        (restated_mrr - closed_mrr).cast(MONEY).alias("restatement"), F.coalesce("differ", F.lit(0)).cast("long").alias("restated_subscriptions"))
