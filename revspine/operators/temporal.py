"""Temporal operators: calendar spine, coverage windows and type-2 histories.

Status and plan histories are built as half-open segments ``[start, end)``
per subscription. Daily tables are produced from closed *runs*: each segment
clipped to the subscription's coverage window and to the spine, then turned
into one row per day only at the very end (``explode_runs``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revspine.functions.columns import event_day, status_of_event
from revspine.functions.intervals import explode_runs

SUB = "subscription_id"


def _date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


# ---------------------------------------------------------------- spine

def spine_bounds(subs: DataFrame, as_of) -> tuple[dt.date, dt.date]:
    """First and last spine day from the staged snapshot, as two dates.

    Start is the least start date; end is the greatest of the first non-null of
    period end, cancel date and start date. A bound no row gives is ``as_of``.
    One global aggregate (partial per task), read back as a single row.
    """
    lo, hi, _ = snapshot_profile(subs, as_of)
    return lo, hi


def snapshot_profile(subs: DataFrame, as_of) -> tuple[dt.date, dt.date, int]:
    """Spine bounds and an upper bound on daily rows, from one aggregate over the snapshot.

    The row bound is the total length of all coverage windows: every daily
    table (status, plan, MRR) holds a subset of those subscription-days. It
    sizes the explode before any history is computed.
    """
    as_of = _date(as_of)
    start = F.to_date("started_at")
    end = F.coalesce(F.to_date("canceled_at"), F.col("current_period_end"), F.lit(as_of))
    row = subs.agg(
        F.min(start).alias("lo"),
        F.max(F.coalesce(F.col("current_period_end"), F.to_date("canceled_at"), start)).alias("hi"),
        F.sum(F.when(start.isNotNull() & (end >= start), F.datediff(end, start) + 1)).alias("days"),
    ).first()
    return (row["lo"] or as_of, row["hi"] or as_of, int(row["days"] or 0))


def spine_frame(spark: SparkSession, start, end) -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive (none when start > end)."""
    start, end = _date(start), _date(end)
    days = (spark.range(1)
                 .where(F.lit(start) <= F.lit(end))
                 .select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date_day")))
    return days.select(
        "date_day",
        F.trunc("date_day", "month").alias("month_start"),
        F.last_day("date_day").alias("month_end"),
        F.year("date_day").alias("year"),
        F.month("date_day").alias("month"))


def date_spine(subs: DataFrame, as_of, start=None, end=None) -> DataFrame:
    """Calendar of every day the subscription data spans, with month bounds.

    Explicit ``start``/``end`` override the bounds taken from the data.
    """
    lo, hi = spine_bounds(subs, as_of)
    return spine_frame(subs.sparkSession, start or lo, end or hi)


# ---------------------------------------------------------------- coverage

def coverage_periods(subs: DataFrame, as_of) -> DataFrame:
    """Closed coverage window per subscription with a start time.

    From the start date to the cancel date, else the current period end, else
    ``as_of``. The window may be empty (end before start).
    """
    start = F.to_date("started_at")
    cancel = F.to_date("canceled_at")
    return subs.where(F.col("started_at").isNotNull()).select(
        SUB, "customer_id", "plan_id", "status", "auto_renew",
        start.alias("start_date"), cancel.alias("cancel_date"),
        start.alias("active_from_date"),
        F.coalesce(cancel, F.col("current_period_end"), F.lit(_date(as_of))).alias("active_to_date"),
        "current_period_start", "current_period_end")


# ---------------------------------------------------------------- change points

def change_points(events: DataFrame, subs: DataFrame) -> DataFrame:
    """Status and plan change points of every subscription, after one shuffle.

    Points: every event on its day (effective date, else day of occurrence)
    with the status its type sets, and for plan changes and creations naming a
    plan also a plan pick; a seed per snapshot row with a start time, on the
    start date, carrying the snapshot status and plan; and a carrier row per
    snapshot row (no day) bringing the snapshot status to the open segment.

    Per subscription and day one status pick survives (an event beats the
    seed, then the greatest event id) and one plan pick (``plan_changed``
    before ``created`` before the seed, then the earliest occurrence, unknown
    last, then the greatest event id). The result has one row per kept day
    with ``status, status_event_id`` (status of the segment starting there,
    snapshot rule applied), ``next_day`` (end of that status segment),
    ``plan_pick`` (the plan point of that day, if any), ``plan_in_force`` (the
    latest plan pick up to that day) and ``next_plan_day``.

    Plan points are a subset of status points, so the kept days bound both
    histories: one aggregate per (subscription, day), partially computed in
    every task before its shuffle (so re-delivered copies or a subscription
    with a huge log collapse early), then one window pass per subscription
    over at most one row per day.
    """
    t = F.col("event_type")
    null_s = F.lit(None).cast(T.StringType())
    plan_event = t.isin("plan_changed", "created") & F.col("new_plan_id").isNotNull()
    ev = events.select(
        SUB, event_day().alias("day"), status_of_event().alias("status"), F.col("event_id"), F.lit(2).alias("src"),
        F.when(plan_event, F.col("new_plan_id")).alias("plan_id"),
        F.when(plan_event, F.when(t == "plan_changed", 3).otherwise(2)).alias("plan_prio"),
        F.col("occurred_at"), F.col("customer_id"), t.alias("change_type"), null_s.alias("snap"))
    seed = subs.where(F.col("started_at").isNotNull()).select(
        SUB, F.to_date("started_at").alias("day"), F.col("status"), null_s.alias("event_id"), F.lit(1).alias("src"),
        F.col("plan_id"), F.when(F.col("plan_id").isNotNull(), 1).alias("plan_prio"),
        F.lit(None).cast(T.TimestampNTZType()).alias("occurred_at"), F.col("customer_id"),
        F.lit("created").alias("change_type"), null_s.alias("snap"))
    carrier = subs.select(
        SUB, F.lit(None).cast(T.DateType()).alias("day"), null_s.alias("status"), null_s.alias("event_id"),
        F.lit(0).alias("src"), null_s.alias("plan_id"), F.lit(None).cast("int").alias("plan_prio"),
        F.lit(None).cast(T.TimestampNTZType()).alias("occurred_at"), null_s.alias("customer_id"),
        null_s.alias("change_type"), F.col("status").alias("snap"))
    points = ev.unionByName(seed).unionByName(carrier)
    eid = F.coalesce(F.col("event_id"), F.lit(""))
    plan_rank = F.when(F.col("plan_prio").isNotNull(), F.struct(
        F.col("plan_prio"), F.col("occurred_at").isNotNull(),
        F.coalesce(-F.unix_micros(F.col("occurred_at").cast(T.TimestampType())), F.lit(0)), eid))
    kept = points.groupBy(SUB, "day").agg(
        F.max_by(F.struct("status", "event_id"), F.struct("src", eid)).alias("s"),
        F.max_by(F.struct("customer_id", "plan_id", "change_type", F.col("event_id").alias("plan_event_id")),
                 plan_rank).alias("plan_pick"),
        F.max("snap").alias("snap"))
    by_day = Window.partitionBy(SUB).orderBy("day")
    dated_pick = F.when(F.col("day").isNotNull(), F.col("plan_pick"))
    hist = kept.select(
        SUB, "day", "s", dated_pick.alias("plan_pick"),
        F.lead("day").over(by_day).alias("next_day"),
        F.max("snap").over(Window.partitionBy(SUB)).alias("snap_status"),
        F.last(dated_pick, ignorenulls=True).over(
            by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("plan_in_force"),
        F.first(F.when(dated_pick.isNotNull(), F.col("day")), ignorenulls=True).over(
            by_day.rowsBetween(1, Window.unboundedFollowing)).alias("next_plan_day"))
    status = (F.when(F.col("next_day").isNull() & F.col("snap_status").isNotNull(), F.col("snap_status"))
               .otherwise(F.col("s.status")))
    return hist.where(F.col("day").isNotNull()).select(
        SUB, "day", status.alias("status"), F.col("s.event_id").alias("status_event_id"), "next_day",
        "plan_pick", "plan_in_force", "next_plan_day")


# ---------------------------------------------------------------- status history

def status_segments(events: DataFrame, subs: DataFrame, points: DataFrame | None = None) -> DataFrame:
    """Type-2 status history from staged events plus a snapshot seed.

    Each kept change point (see ``change_points``) starts a segment that ends,
    exclusive, at the next kept day; the last is open and takes the snapshot
    status when that is not null. Equal neighbours are not merged.
    """
    cp = points if points is not None else change_points(events, subs)
    return cp.select(SUB, "status", F.col("day").alias("status_start_date"),
                     F.col("next_day").alias("status_end_date"), "status_event_id")


def _coverage_in_spine(coverage: DataFrame, spine_start, spine_end) -> DataFrame:
    """Coverage windows clipped to the spine, as a side of a join that grows with the subscriptions.

    Both sides are shuffled: the snapshot's files are so small for their rows that Spark
    would take the windows for a small table and gather them on the driver.
    """
    return coverage.select(
        SUB, "customer_id", "plan_id",
        F.greatest(F.col("active_from_date"), F.lit(_date(spine_start))).alias("lo"),
        F.least(F.col("active_to_date"), F.lit(_date(spine_end))).alias("hi"),
    ).where(F.col("lo") <= F.col("hi")).hint("merge")


def status_runs(coverage: DataFrame, segments: DataFrame, spine_start, spine_end) -> DataFrame:
    """Closed runs ``[run_from, run_to]`` of one daily status per subscription.

    Each segment is clipped to coverage and spine. Segments of a subscription
    are contiguous from its first start onward (as ``status_segments``
    builds them), so the only days no segment covers are those before the
    first start: they are ``active``, as is all coverage of a subscription
    whose segments all start later. One left join from coverage to the
    segments (already hash-partitioned by subscription) does both.
    """
    cov = _coverage_in_spine(coverage, spine_start, spine_end)
    first = F.min("status_start_date").over(Window.partitionBy(SUB))
    seg = segments.select(F.col(SUB).alias("s_sub"), "status", "status_start_date", "status_end_date",
                          first.alias("first_start"))
    overlap = ((cov[SUB] == seg["s_sub"]) & (seg["status_start_date"] <= cov["hi"])
               & (seg["status_end_date"].isNull() | (F.date_sub(seg["status_end_date"], 1) >= cov["lo"])))
    j = cov.join(seg, overlap, "left")
    matched = F.col("s_sub").isNotNull()
    in_segment = F.struct(
        F.coalesce("status", F.lit("active")).alias("daily_status"),
        F.greatest("status_start_date", "lo").alias("run_from"),
        F.least(F.date_sub("status_end_date", 1), F.col("hi")).alias("run_to"))
    before_first = F.struct(
        F.lit("active").alias("daily_status"), F.col("lo").alias("run_from"),
        F.when(matched, F.least(F.col("hi"), F.date_sub("first_start", 1))).otherwise(F.col("hi")).alias("run_to"))
    runs = F.when(~matched, F.array(before_first)).when(
        F.col("status_start_date") == F.col("first_start"), F.array(in_segment, before_first)).otherwise(
        F.array(in_segment))
    out = j.select(SUB, "customer_id", "plan_id", F.inline(runs))
    return out.where(F.col("run_from") <= F.col("run_to"))


def status_daily(coverage: DataFrame, segments: DataFrame, spine_start, spine_end,
                 partitions: int | None = None) -> DataFrame:
    """One status row per subscription and covered spine day, with day flags.

    ``plan_id`` is the snapshot's current plan, not the plan on that day.
    """
    days = explode_runs(status_runs(coverage, segments, spine_start, spine_end), partitions=partitions)
    active = F.col("daily_status") == "active"
    return days.select(
        "date_day", SUB, "customer_id", "plan_id", "daily_status",
        active.alias("is_active_day"), active.alias("is_billable_day"))


# ---------------------------------------------------------------- plan history

def plan_segments(events: DataFrame, subs: DataFrame, points: DataFrame | None = None) -> DataFrame:
    """Type-2 plan history from plan changes, creations naming a plan and a seed.

    Each day with a plan pick (see ``change_points``) starts a segment that
    ends, exclusive, at the next such day; the last is open. Reactivations do
    not change the plan; ``customer_id`` is the point's own.
    """
    cp = points if points is not None else change_points(events, subs)
    return cp.where(F.col("plan_pick").isNotNull()).select(
        SUB, F.col("plan_pick.customer_id").alias("customer_id"), F.col("plan_pick.plan_id").alias("plan_id"),
        F.col("day").alias("plan_start_date"), F.col("next_plan_day").alias("plan_end_date"),
        F.col("plan_pick.change_type").alias("change_type"), F.col("plan_pick.plan_event_id").alias("plan_event_id"))


def history_runs(coverage: DataFrame, points: DataFrame, spine_start, spine_end) -> DataFrame:
    """Closed runs on which both status and plan are constant, clipped to coverage and spine.

    Between consecutive kept days of ``change_points`` neither status nor plan
    changes, so each kept day with a plan in force is one candidate run: the
    status of its segment and the latest plan pick. Days before the first plan
    point have no plan and give no run. One join with coverage, no status ×
    plan join. Exactly the (subscription, day) pairs of ``status_daily``
    inner-joined to ``plan_daily``.
    """
    cov = _coverage_in_spine(coverage, spine_start, spine_end).drop("plan_id")
    seg = points.where(F.col("plan_in_force").isNotNull()).select(
        F.col(SUB).alias("h_sub"), F.coalesce("status", F.lit("active")).alias("daily_status"),
        F.col("plan_in_force.plan_id").alias("plan_id"), F.col("day"), F.col("next_day"))
    j = cov.join(seg, (cov[SUB] == seg["h_sub"]) & (seg["day"] <= cov["hi"])
                 & (seg["next_day"].isNull() | (F.date_sub(seg["next_day"], 1) >= cov["lo"])))
    return j.select(
        SUB, "customer_id", "plan_id", "daily_status",
        F.greatest("day", "lo").alias("run_from"),
        F.least(F.date_sub("next_day", 1), F.col("hi")).alias("run_to"),
    ).where(F.col("run_from") <= F.col("run_to"))


def plan_runs(coverage: DataFrame, segments: DataFrame, spine_start, spine_end) -> DataFrame:
    """Closed runs of the plan in force, clipped to coverage and spine.

    ``customer_id`` is the snapshot's. Days no segment covers have no run.
    """
    cov = _coverage_in_spine(coverage, spine_start, spine_end).drop("plan_id")
    seg = segments.select(SUB, "plan_id", "plan_start_date", "plan_end_date")
    runs = seg.join(cov, SUB).select(
        SUB, "customer_id", "plan_id",
        F.greatest("plan_start_date", "lo").alias("run_from"),
        F.least(F.date_sub("plan_end_date", 1), F.col("hi")).alias("run_to"))
    return runs.where(F.col("run_from") <= F.col("run_to"))


def plan_daily(coverage: DataFrame, segments: DataFrame, spine_start, spine_end,
               partitions: int | None = None) -> DataFrame:
    """The plan in force for each subscription on each covered spine day."""
    days = explode_runs(plan_runs(coverage, segments, spine_start, spine_end), partitions=partitions)
    return days.select("date_day", SUB, "customer_id", "plan_id")
