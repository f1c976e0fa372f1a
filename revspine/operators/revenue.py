"""Revenue operators: contract MRR, customer MRR, monthly movements, invoices.

MRR comes from status and plan, never from invoices: only ``active`` days earn
the plan's ``mrr_equivalent``. MRR is a level, so it is never summed over days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revspine.functions.columns import month_start
from revspine.functions.intervals import explode_runs, overlaps
from revspine.schemas import MONEY

SUB = "subscription_id"


def _zero():
    return F.lit(0).cast(MONEY)


def price_runs(runs: DataFrame, plans: DataFrame) -> DataFrame:
    """Price closed runs of constant (subscription, status, plan) from the staged catalogue.

    MRR is the plan's ``mrr_equivalent`` on active days, 0 for a plan missing
    from the catalogue and 0 on any other status; runs with negative MRR are
    dropped. The catalogue is broadcast after a size check.
    """
    catalogue = plans.select("plan_id", "plan_name", "billing_frequency", "mrr_equivalent")
    priced = runs.join(catalogue, "plan_id", "left")
    active = F.col("daily_status") == "active"
    mrr = F.when(active, F.coalesce(F.col("mrr_equivalent"), _zero())).otherwise(_zero()).cast(MONEY)
    return priced.select(
        SUB, "customer_id", "plan_id", "plan_name", "billing_frequency", "daily_status",
        active.alias("is_active_day"), mrr.alias("mrr"), "run_from", "run_to",
    ).where(F.col("mrr") >= 0)


def mrr_runs(status_runs: DataFrame, plan_runs: DataFrame, plans: DataFrame) -> DataFrame:
    """Priced runs from separate status and plan runs (the intersection of the two).

    Both sets are disjoint per subscription, so a sweep intersects them
    (``overlaps``). ``temporal.history_runs`` gives the same runs directly.
    """
    p = plan_runs.select(SUB, "plan_id", F.col("run_from").alias("p_from"), F.col("run_to").alias("p_to"))
    both = overlaps(status_runs, p, SUB, ("run_from", "run_to"), ("p_from", "p_to"),
                    ["customer_id", "daily_status"], ["plan_id"]).select(
        SUB, "customer_id", "plan_id", "daily_status", F.col("piece_from").alias("run_from"),
        F.col("piece_to").alias("run_to"))
    return price_runs(both, plans)


def contract_mrr_daily(runs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Daily contract MRR per subscription, one row per subscription and day.

    Exactly the day rows of ``status_daily`` inner-joined to ``plan_daily``,
    made from the priced runs by a single explode over ``partitions``
    partitions (default: the configured shuffle parallelism).
    """
    days = explode_runs(runs, partitions=partitions)
    return days.select("date_day", SUB, "customer_id", "plan_id", "plan_name", "billing_frequency",
                       "daily_status", "is_active_day", "mrr")


def part_of(parts: int) -> Column:
    """The part of a month's rows that a subscription belongs to, such as ``3-of-16``."""
    return F.concat(F.pmod(F.xxhash64(SUB), F.lit(parts)).cast("string"), F.lit(f"-of-{parts}"))


def fact_by_month(runs: DataFrame, partitions: int, parts: int = 1) -> DataFrame:
    """The daily MRR fact's rows with their ``month`` and ``part``, dealt out so that each task writes few folders.

    Months are divided into ``parts`` by subscription. Runs are cut at month
    ends, named and dealt by month and part while they are still few; each task then makes the
    days of its own range. A small month shares its task with others, and a large
    part is shared by many.
    """
    return days_by_month(runs_by_month(runs, parts), partitions)


def runs_by_month(runs: DataFrame, parts: int) -> DataFrame:
    """Runs cut at month ends, with the ``month`` and ``part`` that their days are stored under."""
    return run_months(runs).withColumn("part", part_of(parts)).withColumn("month", F.date_format("month", "yyyy-MM"))


def days_by_month(named: DataFrame, partitions: int) -> DataFrame:
    """The fact's rows from ``runs_by_month``, dealt out by month and part.

    Runs are sorted while they are few, so a task fills one folder after another, and rows of a
    subscription lie together in it.
    """
    dealt = named.repartitionByRange(partitions, "month", "part", SUB).sortWithinPartitions("month", "part", SUB)
    return dealt.withColumn("date_day", F.explode(F.sequence("lo", "hi"))).select(
        "date_day", SUB, "customer_id", "plan_id", "daily_status", "mrr", "month", "part")


def last_fact_day(runs: DataFrame) -> dt.date | None:
    """The greatest day of the daily MRR fact, read from its runs (one small aggregate)."""
    return runs.agg(F.max("run_to")).first()[0]


def customer_runs(runs: DataFrame) -> DataFrame:
    """Runs on which a customer's MRR and numbers of subscriptions stay the same.

    Every subscription run adds to its customer on its first day and takes away
    on the day after its last. These changes are summed per customer and day
    before they move, so even a reseller has one row per day, and a running
    total over the days gives ``run_from, run_to, mrr, subscriptions,
    active_subscriptions``. Days without any subscription have no run.
    """
    active = (F.col("daily_status") == "active").cast("long")
    change = lambda day, sign: F.struct(
        day.alias("day"), (F.col("mrr") * sign).cast(MONEY).alias("mrr"), F.lit(sign).cast("long").alias("subscriptions"),
        (active * sign).alias("active"))
    changes = runs.select("customer_id", F.inline(F.array(
        change(F.col("run_from"), 1), change(F.date_add("run_to", 1), -1))))
    daily = changes.groupBy("customer_id", "day").agg(
        F.sum("mrr").alias("mrr"), F.sum("subscriptions").alias("subscriptions"), F.sum("active").alias("active"))
    by_day = Window.partitionBy("customer_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "customer_id", F.col("day").alias("run_from"), F.date_sub(F.lead("day").over(by_day), 1).alias("run_to"),
        F.sum("mrr").over(so_far).cast(MONEY).alias("mrr"), F.sum("subscriptions").over(so_far).alias("subscriptions"),
        F.sum("active").over(so_far).alias("active_subscriptions")).where("subscriptions > 0")


def customer_mrr_daily(runs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Daily MRR and subscription count per customer, from the fact's runs.

    Only the finished customer runs become day rows; no day rows are shuffled.
    Subscriptions without MRR count too.
    """
    return explode_runs(customer_runs(runs), key="customer_id", partitions=partitions).select(
        "date_day", "customer_id", F.col("mrr").alias("customer_mrr"), F.col("subscriptions").alias("subscription_count"),
        (F.col("mrr") > 0).alias("has_positive_mrr"))


def customer_mrr_monthly(customer_daily: DataFrame, basis: str = "observed", last_day=None) -> DataFrame:
    """Per customer and month: ``mrr_start`` and ``mrr_end``.

    ``basis="observed"`` reads them on the customer's first and last observed
    day of the month (one aggregation with ``min_by``/``max_by``).
    ``basis="prior_close"`` uses a gap-free month grid where the start is the
    previous month's closing MRR (see ``mrr_movements_prior_close``).
    """
    if basis == "prior_close":
        return mrr_movements_prior_close(customer_daily, last_day).select("customer_id", "month", "mrr_start", "mrr_end")
    if basis != "observed":
        raise ValueError("basis is 'observed' or 'prior_close'")
    return customer_daily.groupBy("customer_id", month_start("date_day").alias("month")).agg(
        F.min_by("customer_mrr", "date_day").alias("mrr_start"),
        F.max_by("customer_mrr", "date_day").alias("mrr_end"))


def classify_movement(start="mrr_start", end="mrr_end"):
    s, e = F.col(start), F.col(end)
    return (F.when((s == 0) & (e > 0), "new")
             .when((s > 0) & (e == 0), "churn")
             .when((s > 0) & (e > 0) & (e > s), "expansion")
             .when((s > 0) & (e > 0) & (e < s), "contraction")
             .when((s > 0) & (e > 0), "retained")
             .otherwise("no_mrr"))


def mrr_movements(monthly: DataFrame) -> DataFrame:
    """Classify each customer-month: new, churn, expansion, contraction, retained, no_mrr."""
    return monthly.select(
        "customer_id", "month", "mrr_start", "mrr_end",
        (F.col("mrr_end") - F.col("mrr_start")).cast(MONEY).alias("mrr_delta"),
        classify_movement().alias("movement_type"))


def closing_mrr(customer_daily: DataFrame, last_day) -> DataFrame:
    """Customer MRR on each month's closing day (last calendar day, or ``last_day``)."""
    d = F.col("date_day")
    return customer_daily.where(d == F.least(F.last_day(d), F.lit(last_day))).select(
        "customer_id", month_start(d).alias("month"), F.col("customer_mrr").alias("closing"))


def movements_from_closings(months: DataFrame, last_day) -> DataFrame:
    """Movements on a gap-free monthly grid from ``customer_id, month, closing`` of the months with a row.

    Each month is followed by the months up to the next one with a row, the last by one
    month at most, and these close at 0. So no grid has to be built and joined, and
    all that is moved is one row per customer and month.
    """
    w = Window.partitionBy("customer_id").orderBy("month")
    last_month = F.trunc(F.lit(last_day), "month")
    until = F.coalesce(F.add_months(F.lead("month").over(w), -1), F.least(F.add_months("month", 1), last_month))
    before = F.when(F.lag("month").over(w) == F.add_months("month", -1), F.lag("closing").over(w))
    steps = months.where(F.col("month") <= last_month).select(
        "customer_id", "closing", F.coalesce(before, _zero()).alias("before"), F.col("month").alias("first"), until.alias("until"))
    filled = steps.select("*", F.posexplode(F.sequence("first", "until", F.expr("interval 1 month"))).alias("gap", "month"))
    at = lambda gap, value: F.when(F.col("gap") == gap, F.col(value))
    return mrr_movements(filled.select(
        "customer_id", "month", F.coalesce(at(0, "before"), at(1, "closing"), _zero()).alias("mrr_start"),
        F.coalesce(at(0, "closing"), _zero()).alias("mrr_end")))


def mrr_movements_prior_close(customer_daily: DataFrame, last_day=None) -> DataFrame:
    """Movements on a gap-free monthly grid opening at the previous month's close.

    Per customer, months run from the first month with a row to the month after
    the last, capped at the month of ``last_day`` (default: the greatest day
    present). A month's end is its closing MRR, 0 without a row that day.
    """
    if last_day is None:
        last_day = customer_daily.agg(F.max("date_day")).first()[0]
    if last_day is None:
        return customer_daily.sparkSession.createDataFrame(
            [], "customer_id string, month date, mrr_start decimal(18,2), mrr_end decimal(18,2), "
                "mrr_delta decimal(18,2), movement_type string")
    d = F.col("date_day")
    closes = d == F.least(F.last_day(d), F.lit(last_day))
    months = customer_daily.groupBy("customer_id", month_start(d).alias("month")).agg(
        F.coalesce(F.max(F.when(closes, F.col("customer_mrr"))), _zero()).alias("closing"))
    return movements_from_closings(months, last_day)


def first_paid(invoices: DataFrame) -> DataFrame:
    """Each customer's earliest payment among paid invoices: the cohort anchor."""
    paid = invoices.where((F.col("invoice_status") == "paid") & F.col("paid_at").isNotNull())
    first = paid.groupBy("customer_id").agg(F.min("paid_at").alias("first_paid_at"))
    return first.select("customer_id", "first_paid_at",
                        F.to_date("first_paid_at").alias("first_paid_date"),
                        month_start(F.to_date("first_paid_at")).alias("first_paid_month"))


def enrich_invoice_lines(lines: DataFrame, invoices: DataFrame, plans: DataFrame) -> DataFrame:
    """Staged lines with header and plan attributes, proration flags and service days.

    Lines without a header keep null header columns. The header join is a
    shuffle join on invoice id; the plan catalogue is broadcast after a size check.
    """
    header = invoices.select(
        "invoice_id", "invoice_status", "currency", F.col("total_amount").alias("invoice_total_amount"),
        "issued_at", "paid_at", F.col("is_paid").alias("is_paid_invoice"), "is_uncollectible",
        "days_to_payment")
    catalogue = plans.select("plan_id", "plan_name", "billing_frequency", "billing_period_months")
    t = F.col("line_type")
    return (lines.join(header, "invoice_id", "left")
                 .join(catalogue, "plan_id", "left")
                 .select(
                     "invoice_line_id", "invoice_id", "subscription_id", "customer_id", "plan_id", "line_type",
                     "amount", "service_period_start", "service_period_end", "quantity", "description",
                     "is_recurring", "is_proration", "is_adjustment", "is_credit",
                     "invoice_status", "currency", "invoice_total_amount", "issued_at", "paid_at",
                     "is_paid_invoice", "is_uncollectible", "days_to_payment",
                     "plan_name", "billing_frequency", "billing_period_months",
                     F.coalesce(t == "proration_credit", F.lit(False)).alias("is_proration_credit"),
                     F.coalesce(t == "proration_charge", F.lit(False)).alias("is_proration_charge"),
                     F.datediff("service_period_end", "service_period_start").alias("service_days"),
                     F.col("amount").alias("net_amount")))


# ---------------------------------------------------------------- month-grain paths from runs
#
# Monthly figures need MRR on a few days per month only (first and last
# observed day, or the closing day). They are computed from the fact's runs
# split at month boundaries — about one row per run and month instead of one
# per subscription and day — and give exactly the same rows as the daily
# operators above.

def run_months(runs: DataFrame) -> DataFrame:
    """Each fact run split at month boundaries: ``month``, clipped ``lo``/``hi``."""
    months = F.sequence(F.trunc("run_from", "month"), F.trunc("run_to", "month"), F.expr("interval 1 month"))
    split = runs.where(F.col("run_from") <= F.col("run_to")).select(
        "*", F.explode(months).alias("month"))
    return split.select(
        "*", F.greatest(F.col("run_from"), F.col("month")).alias("lo"),
        F.least(F.col("run_to"), F.last_day("month")).alias("hi")).drop("run_from", "run_to")


def customer_mrr_monthly_from_runs(runs: DataFrame) -> DataFrame:
    """``customer_mrr_monthly`` without day rows.

    The first observed day of a customer-month is the least clipped run start;
    the runs covering it are exactly those starting there, so the month's
    opening MRR is the sum over runs starting on that day (likewise for the
    last day and run ends). Sums per (customer, month, day) are partial
    aggregates, so a customer with a large share of runs is split before the
    shuffle.
    """
    rm = run_months(runs)
    both_ends = F.array(F.struct(F.lit(0).alias("side"), F.col("lo").alias("day")),
                        F.struct(F.lit(1).alias("side"), F.col("hi").alias("day")))
    ends = rm.select("customer_id", "month", "mrr", F.inline(both_ends))
    per_day = ends.groupBy("customer_id", "month", "side", "day").agg(F.sum("mrr").alias("m"))
    return per_day.groupBy("customer_id", "month").agg(
        F.min_by("m", F.when(F.col("side") == 0, F.col("day"))).cast(MONEY).alias("mrr_start"),
        F.max_by("m", F.when(F.col("side") == 1, F.col("day"))).cast(MONEY).alias("mrr_end"))


def closing_rows_from_runs(runs: DataFrame, last_day, by=("customer_id",)) -> DataFrame:
    """Runs covering each month's closing day, per month and ``by`` columns.

    Returns ``month, *by, closing`` (sum of MRR on the closing day) for every
    month in which some run of that group covers its closing day (the last
    calendar day, or ``last_day`` in its month).
    """
    rm = run_months(runs)
    covers = F.col("hi") == F.least(F.last_day("month"), F.lit(last_day))
    return rm.where(covers).groupBy("month", *by).agg(F.sum("mrr").cast(MONEY).alias("closing"))


def mrr_movements_prior_close_from_runs(runs: DataFrame, last_day) -> DataFrame:
    """``mrr_movements_prior_close`` from runs: closing MRR on a gap-free month grid."""
    if last_day is None:
        return mrr_movements_prior_close(runs.sparkSession.createDataFrame(
            [], "date_day date, customer_id string, customer_mrr decimal(18,2)"), None)
    covers = F.col("hi") == F.least(F.last_day("month"), F.lit(last_day))
    months = run_months(runs).groupBy("customer_id", "month").agg(
        F.coalesce(F.sum(F.when(covers, F.col("mrr"))), _zero()).cast(MONEY).alias("closing"))
    return movements_from_closings(months, last_day)


def customer_mrr_on(runs: DataFrame, day) -> DataFrame:
    """Customer MRR and subscription count on one day, from the runs covering it."""
    d = F.lit(day)
    return (runs.where((F.col("run_from") <= d) & (F.col("run_to") >= d))
                .groupBy("customer_id").agg(F.sum("mrr").cast(MONEY).alias("customer_mrr"),
                                            F.count(F.lit(1)).alias("subscription_count")))
