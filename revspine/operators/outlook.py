"""Looking ahead: how long subscriptions last, and the MRR that is already committed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revspine.functions.columns import event_day, month_start, status_of_event
from revspine.functions.intervals import lookup_containing
from revspine.operators.temporal import _date
from revspine.schemas import MONEY

SUB = "subscription_id"


def subscription_survival(coverage: DataFrame, plan_segments: DataFrame, events: DataFrame, as_of) -> DataFrame:
    """Per first plan and age in days, the share of subscriptions that last longer (Kaplan-Meier).

    A subscription ends on its first cancel day, by snapshot or event, whatever
    follows. One that still runs counts as at risk up to its age on ``as_of``, so
    young subscriptions do not make a plan look better or worse than it is.
    """
    as_of = F.lit(_date(as_of))
    segments = plan_segments.select(SUB, "plan_id", "plan_start_date", F.date_sub("plan_end_date", 1).alias("plan_last_date"))
    started = coverage.where(F.col("start_date") <= as_of).select(SUB, "start_date", "cancel_date")
    first = lookup_containing(segments, started, SUB, ("plan_start_date", "plan_last_date"), "start_date", ["plan_id"])
    cancels = events.where(status_of_event() == "canceled").select(SUB, event_day().alias("day")).distinct()
    counted = lambda day: F.when(F.col(day).between(F.col("start_date"), as_of), F.col(day))
    ends = first.join(cancels, SUB, "left").groupBy(SUB, "plan_id", "start_date").agg(
        F.min(F.least(counted("cancel_date"), counted("day"))).alias("end_date"))
    ages = ends.groupBy("plan_id", F.datediff(F.coalesce("end_date", as_of), "start_date").alias("age_days")).agg(
        F.count("*").alias("seen_last"), F.count("end_date").alias("ended"))
    # One row per plan and age from here on.
    at_risk = F.sum("seen_last").over(Window.partitionBy("plan_id").orderBy(F.desc("age_days")))
    lasting = F.product(1 - F.col("ended") / F.col("at_risk")).over(Window.partitionBy("plan_id").orderBy("age_days"))
    return ages.withColumn("at_risk", at_risk).withColumn("survival", lasting).where("ended > 0").select(
        "plan_id", "age_days", "at_risk", "ended", "survival")


def committed_mrr_outlook(runs: DataFrame, coverage: DataFrame, plan_segments: DataFrame, plans: DataFrame, as_of,
                          months: int = 12) -> DataFrame:
    """MRR of the coming months if nothing happens but what is known on ``as_of``, a month's last day.

    Subscriptions keep their MRR until a scheduled plan change, their cancel date or,
    if they do not renew, the end of their period. Each is reduced to its last plan
    per month; from there on only monthly sums of changes are moved.
    """
    day = _date(as_of)
    if (day + dt.timedelta(1)).day != 1:
        raise ValueError("as_of must be the last day of a month")
    this_month, zero = F.lit(day.replace(day=1)), F.lit(0).cast(MONEY)
    known_end = F.least("cancel_date", F.when(~F.col("auto_renew"), F.col("current_period_end")))
    ends = coverage.select(SUB, F.when(known_end.isNotNull(), month_start(
        F.greatest(known_end, F.lit(day + dt.timedelta(1))))).alias("end_month"))
    held = runs.where((F.col("run_from") <= F.lit(day)) & (F.col("run_to") >= F.lit(day)) & (F.col("mrr") > 0)).select(
        SUB, "mrr").join(ends, SUB).select(SUB, this_month.alias("month"), "mrr", "end_month", F.lit(True).alias("held"))
    planned = plan_segments.where((F.col("plan_start_date") > F.lit(day)) & (
        F.col("plan_start_date") < F.add_months(this_month, months + 1))).join(plans.select("plan_id", "mrr_equivalent"), "plan_id", "left")
    price = F.greatest(F.coalesce("mrr_equivalent", zero), zero).cast(MONEY)
    planned = planned.groupBy(SUB, month_start("plan_start_date").alias("month")).agg(F.max_by(price, "plan_start_date").alias("mrr"))

    by_month = Window.partitionBy(SUB).orderBy("month")
    steps = held.unionByName(planned, allowMissingColumns=True).select(
        "month", "mrr", F.first("held").over(by_month).alias("held"), F.first("end_month").over(by_month).alias("end_month"),
        F.lag("mrr").over(by_month).alias("before"), F.lead("month").over(by_month).alias("next_month")).where(
        F.col("held") & (F.col("end_month").isNull() | (F.col("month") < F.col("end_month"))))
    is_last = F.col("next_month").isNull() | (F.col("next_month") >= F.col("end_month"))
    change = lambda month, ended, moved: F.struct(
        month.alias("month"), ended.cast(MONEY).alias("ended"), moved.cast(MONEY).alias("moved"))
    changes = steps.select(F.inline(F.array(
        change(F.col("month"), zero, F.col("mrr") - F.coalesce("before", zero)),
        change(F.when(is_last, F.col("end_month")), -F.col("mrr"), zero)))).groupBy("month").agg(
        F.sum("ended").alias("ended"), F.sum("moved").alias("moved"))

    calendar = runs.sparkSession.range(months + 1).select(F.add_months(this_month, F.col("id").cast("int")).alias("month"))
    ended, moved = [F.coalesce(c, zero).cast(MONEY) for c in ("ended", "moved")]
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per month
    return calendar.join(changes, "month", "left").select("month", ended.alias("ended_mrr"), moved.alias("plan_change_mrr")).withColumn(
        "committed_mrr", F.sum(F.col("ended_mrr") + F.col("plan_change_mrr")).over(so_far).cast(MONEY)).where(
        F.col("month") > this_month).select(
        "month", (F.col("committed_mrr") - F.col("ended_mrr") - F.col("plan_change_mrr")).cast(MONEY).alias("opening_mrr"),
        "ended_mrr", "plan_change_mrr", "committed_mrr")
