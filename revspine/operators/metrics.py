"""SaaS metrics over the daily MRR fact, monthly movements and invoices.

Ratios are doubles and null on a zero denominator. A month's *closing* MRR is
MRR on its last calendar day, or on the last fact day in that day's month.
Joins to customer attributes happen after aggregating per customer, so a
customer owning a large share of subscriptions is one row when shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revspine.functions.columns import event_day, exact_ratio, month_start, term_days
from revspine.functions.intervals import lookup_containing, merge_adjacent, overlaps
from revspine.operators.temporal import _date
from revspine.schemas import MONEY

SUB = "subscription_id"


def _zero():
    return F.lit(0).cast(MONEY)


def _sum_money(c):
    return F.coalesce(F.sum(c), _zero()).cast(MONEY)


def _per_customer(df: DataFrame) -> DataFrame:
    """A side of a join that grows with the customers: both sides are shuffled.

    Files of runs are so small for their rows that Spark would take such a side
    for a small one and gather it on the driver.
    """
    return df.hint("merge")


# ------------------------------------------------------------------ daily

def daily_totals(customers: DataFrame, dates: DataFrame) -> DataFrame:
    """Per calendar day the sums over ``customer_runs``, zero-filled: MRR, active
    subscriptions and paying customers.

    Each customer run changes the totals on its first day and on the day after
    its last. The changes are summed per day before they move; the running total
    then passes over one row per calendar day.
    """
    paying = (F.col("mrr") > 0).cast("long")
    change = lambda day, sign: F.struct(day.alias("date_day"), (F.col("mrr") * sign).cast(MONEY).alias("mrr"),
                                        (F.col("active_subscriptions") * sign).alias("active"), (paying * sign).alias("paying"))
    changes = customers.select(F.inline(F.array(change(F.col("run_from"), 1), change(F.date_add("run_to", 1), -1))))
    daily = changes.groupBy("date_day").agg(*[F.sum(c).alias(c) for c in ("mrr", "active", "paying")])
    so_far = Window.orderBy("date_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c, kind: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(kind)
    calendar = dates.select("date_day", F.lit(True).alias("listed"))
    return calendar.join(daily, "date_day", "full").select(
        "date_day", "listed", total("mrr", MONEY).alias("total_mrr"), total("active", "long").alias("active_subscriptions"),
        total("paying", "long").alias("paying_customers")).where("listed").drop("listed")


def mrr_trend(customers: DataFrame, dates: DataFrame) -> DataFrame:
    """Total MRR, active subscriptions and paying customers for every calendar day, zero-filled."""
    return daily_totals(customers, dates)


def mrr_as_of(runs: DataFrame, customers: DataFrame, day, by=("customer_segment", "country")) -> DataFrame:
    """MRR, active subscriptions and paying customers on one day, split by customer attributes.

    Reads only the fact runs covering ``day`` (no day rows), aggregates them
    per customer, then attaches attributes. Values are grouped as stored;
    customers absent from ``customers`` fall in the null group.
    """
    d = F.lit(_date(day))
    per_customer = runs.where((F.col("run_from") <= d) & (F.col("run_to") >= d)).groupBy("customer_id").agg(
        F.sum("mrr").alias("mrr"),
        F.count_if(F.col("daily_status") == "active").alias("active"),
        F.max(F.col("mrr") > 0).alias("paying"))
    attrs = customers.select("customer_id", *by)
    j = per_customer.join(attrs, "customer_id", "left")
    return j.groupBy(*by).agg(
        F.sum("mrr").cast(MONEY).alias("mrr"),
        F.sum("active").cast("long").alias("active_subscriptions"),
        F.count_if("paying").alias("paying_customers"))


def active_days(runs: DataFrame, start, end) -> DataFrame:
    """Days each subscription spent in each status between ``start`` and ``end`` inclusive.

    Counted on the fact's runs: the length of each run clipped to the period.
    """
    lo = F.greatest(F.col("run_from"), F.lit(_date(start)))
    hi = F.least(F.col("run_to"), F.lit(_date(end)))
    clipped = runs.select(SUB, "daily_status", lo.alias("lo"), hi.alias("hi")).where(F.col("lo") <= F.col("hi"))
    return clipped.groupBy(SUB, "daily_status").agg(
        F.sum(F.datediff("hi", "lo") + 1).cast("long").alias("days"))


def approx_paying_customers_daily(customers: DataFrame, dates: DataFrame) -> DataFrame:
    """Distinct paying customers and total MRR per day with any.

    Counting the days on which customers start and stop paying is exact and
    cheaper than a sketch per day, so the figure has no error at any size.
    """
    return daily_totals(customers, dates).where("paying_customers > 0").select(
        "date_day", F.col("paying_customers").alias("paying_customers_approx"), "total_mrr")


# ------------------------------------------------------------------ monthly

def _bridge_aggs():
    t, d = F.col("movement_type"), F.col("mrr_delta")
    return [
        _sum_money("mrr_start").alias("opening_mrr"),
        _sum_money(F.when(t == "new", d)).alias("new_mrr"),
        _sum_money(F.when(t == "expansion", d)).alias("expansion_mrr"),
        _sum_money(F.when(t == "contraction", d)).alias("contraction_mrr"),
        _sum_money(F.when(t == "churn", d)).alias("churn_mrr"),
        _sum_money("mrr_end").alias("closing_mrr"),
    ]


BRIDGE_COLS = ["month", "opening_mrr", "new_mrr", "expansion_mrr", "contraction_mrr", "churn_mrr", "closing_mrr"]


def mrr_bridge(movements: DataFrame) -> DataFrame:
    """Per month: opening, new, expansion, contraction, churn and closing MRR."""
    return movements.groupBy("month").agg(*_bridge_aggs()).select(*BRIDGE_COLS)


def _nrr_aggs():
    s = F.col("mrr_start")
    cohort = s > 0
    return [
        F.count_if(cohort).alias("cohort_customers"),
        _sum_money(F.when(cohort, s)).alias("start_mrr"),
        _sum_money(F.when(cohort, F.col("mrr_end"))).alias("end_mrr"),
    ]


def net_revenue_retention(movements: DataFrame) -> DataFrame:
    """Per month: closing over opening MRR of customers who opened the month with MRR."""
    return movements.groupBy("month").agg(*_nrr_aggs()).select(
        "month", "cohort_customers", "start_mrr", "end_mrr", exact_ratio("end_mrr", "start_mrr").alias("nrr"))


def _churn_aggs():
    s, churn = F.col("mrr_start"), F.col("movement_type") == "churn"
    return [
        F.count_if(s > 0).alias("opening_customers"),
        F.count_if(churn).alias("churned_customers"),
        _sum_money(F.when(s > 0, s)).alias("opening_mrr"),
        _sum_money(F.when(churn, s)).alias("churned_mrr"),
    ]


def churn_rates(movements: DataFrame) -> DataFrame:
    """Per month: logo churn (churned / opening customers) and revenue churn."""
    return movements.groupBy("month").agg(*_churn_aggs()).select(
        "month", "opening_customers", "churned_customers",
        exact_ratio("churned_customers", "opening_customers").alias("logo_churn_rate"),
        "opening_mrr", "churned_mrr", exact_ratio("churned_mrr", "opening_mrr").alias("revenue_churn_rate"))


def monthly_saas_kpis(movements: DataFrame) -> DataFrame:
    """One dashboard row per month: the bridge, NRR, churn rates and paying customers,
    from a single aggregation."""
    aggs = _bridge_aggs() + [
        _sum_money(F.when(F.col("mrr_start") > 0, F.col("mrr_start"))).alias("_nrr_start"),
        _sum_money(F.when(F.col("mrr_start") > 0, F.col("mrr_end"))).alias("_nrr_end"),
        F.count_if(F.col("mrr_start") > 0).alias("_open_n"),
        F.count_if(F.col("movement_type") == "churn").alias("_churn_n"),
        _sum_money(F.when(F.col("movement_type") == "churn", F.col("mrr_start"))).alias("_churn_mrr"),
        F.count_if(F.col("mrr_end") > 0).alias("paying_customers"),
    ]
    m = movements.groupBy("month").agg(*aggs)
    return m.select(
        *BRIDGE_COLS,
        exact_ratio("_nrr_end", "_nrr_start").alias("nrr"),
        exact_ratio("_churn_n", "_open_n").alias("logo_churn_rate"),
        exact_ratio("_churn_mrr", "_nrr_start").alias("revenue_churn_rate"),
        "paying_customers")


def mrr_by_segment_monthly(closing: DataFrame, customers: DataFrame) -> DataFrame:
    """Closing MRR and paying customers per month and customer segment (as stored).

    ``closing`` has one row per customer and month whose closing day has a
    row: ``customer_id, month, closing`` (see ``revenue.closing_mrr`` or
    ``revenue.closing_rows_from_runs``).
    """
    j = closing.join(_per_customer(customers.select("customer_id", "customer_segment")), "customer_id", "left")
    return j.groupBy("month", "customer_segment").agg(
        F.sum("closing").cast(MONEY).alias("closing_mrr"),
        F.count_if(F.col("closing") > 0).alias("paying_customers"))


def plan_mix(closing_by_plan: DataFrame, plans: DataFrame) -> DataFrame:
    """Closing MRR per month and plan, with each plan's share of the month's total.

    ``closing_by_plan``: ``month, plan_id, closing`` for plans with a fact row
    on the month's closing day. The share divides by a per-month window over
    at most (months × plans) rows.
    """
    cat = plans.select("plan_id", "billing_frequency")
    month_total = F.sum("closing_mrr").over(Window.partitionBy("month"))
    return closing_by_plan.select("month", "plan_id", F.col("closing").alias("closing_mrr")).join(
        cat, "plan_id", "left").select(
        "month", "plan_id", "billing_frequency", "closing_mrr",
        exact_ratio(F.col("closing_mrr"), month_total).alias("mrr_share"))


# ------------------------------------------------------------------ cohorts

def _cohort_members(anchor: str, first_paid: DataFrame, customers: DataFrame | None, last_month) -> DataFrame:
    if anchor == "first_paid":
        members = first_paid.select("customer_id", F.col("first_paid_month").alias("cohort_month"))
    elif anchor == "signup":
        members = customers.select("customer_id", month_start(F.to_date("created_at")).alias("cohort_month"))
    else:
        raise ValueError("anchor is 'first_paid' or 'signup'")
    return members.where(F.col("cohort_month").isNotNull() & (F.col("cohort_month") <= F.lit(last_month)))


def _cohort_grid(members: DataFrame, closing: DataFrame, last_day) -> DataFrame:
    """Zero-filled grid (cohort_month, months_since) with cohort size, retained
    customers and closing MRR."""
    last_month = F.trunc(F.lit(last_day), "month")
    sizes = members.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    grid = sizes.select("cohort_month", "cohort_customers", F.explode(F.sequence(
        F.lit(0), F.months_between(last_month, F.col("cohort_month")).cast("int"))).alias("months_since"))
    j = closing.join(_per_customer(members), "customer_id").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "closing")
    ages = j.where(F.col("months_since") >= 0).groupBy("cohort_month", "months_since").agg(
        F.count_if(F.col("closing") > 0).alias("retained_customers"),
        F.sum("closing").alias("closing_mrr"))
    return grid.join(ages, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_customers",
        F.coalesce("retained_customers", F.lit(0)).cast("long").alias("retained_customers"),
        F.coalesce("closing_mrr", _zero()).cast(MONEY).alias("closing_mrr"))


def cohort_logo_retention(closing: DataFrame, first_paid: DataFrame, last_day,
                          anchor: str = "first_paid", customers: DataFrame | None = None) -> DataFrame:
    """Share of each cohort with positive closing MRR, by months since the cohort month.

    ``closing`` holds customer closing MRR per month (``customer_id, month,
    closing``). The cohort month is the first paid month (default) or, with
    ``anchor='signup'``, the month the customer was created.
    """
    members = _cohort_members(anchor, first_paid, customers, F.trunc(F.lit(last_day), "month"))
    g = _cohort_grid(members, closing, last_day)
    return g.select("cohort_month", "months_since", F.col("cohort_customers").cast("long").alias("cohort_customers"),
                    "retained_customers", exact_ratio("retained_customers", "cohort_customers").alias("retention_rate"))


def cohort_revenue_retention(closing: DataFrame, first_paid: DataFrame, last_day,
                             anchor: str = "first_paid", customers: DataFrame | None = None) -> DataFrame:
    """Each cohort's closing MRR at each age over its closing MRR at age zero."""
    members = _cohort_members(anchor, first_paid, customers, F.trunc(F.lit(last_day), "month"))
    g = _cohort_grid(members, closing, last_day)
    base = F.first(F.when(F.col("months_since") == 0, F.col("closing_mrr")), ignorenulls=True).over(
        Window.partitionBy("cohort_month"))
    return g.select("cohort_month", "months_since", "closing_mrr", base.cast(MONEY).alias("base_mrr")).select(
        "cohort_month", "months_since", "closing_mrr", "base_mrr",
        exact_ratio("closing_mrr", "base_mrr").alias("revenue_retention"))


def net_dollar_retention_by_cohort(closing: DataFrame, first_paid: DataFrame, as_of) -> DataFrame:
    """Each first-payment cohort's MRR twelve months on, over its MRR in the cohort month.

    ``closing`` has ``month, customer_id, closing`` on last calendar days.
    Only customers with MRR in their cohort month count, and only cohorts whose
    thirteenth month is over by ``as_of``.
    """
    cohort = F.col("cohort_month")
    members = first_paid.select("customer_id", F.col("first_paid_month").alias("cohort_month")).where(
        F.last_day(F.add_months(cohort, 12)) <= F.lit(_date(as_of)))
    at = lambda months: F.coalesce(F.sum(F.when(F.col("month") == F.add_months(cohort, months), F.col("closing"))), _zero())
    pairs = closing.join(_per_customer(members), "customer_id").groupBy("customer_id", "cohort_month").agg(
        at(0).alias("s"), at(12).alias("e")).where("s > 0")
    s, e = F.col("s"), F.col("e")
    return pairs.groupBy("cohort_month").agg(
        F.count("*").alias("customers"), _sum_money("s").alias("start_mrr"),
        _sum_money(F.when(e > s, e - s)).alias("expansion_mrr"),
        _sum_money(F.when((e < s) & (e > 0), e - s)).alias("contraction_mrr"),
        _sum_money(F.when(e == 0, -s)).alias("churn_mrr"), _sum_money("e").alias("end_mrr")).withColumn(
        "net_dollar_retention", exact_ratio("end_mrr", "start_mrr"))


def plan_change_funnel(coverage: DataFrame, plan_segments: DataFrame, plans: DataFrame, changes: DataFrame,
                       events: DataFrame, as_of, terms: int = 3) -> DataFrame:
    """Per first plan, how many subscriptions upgrade, downgrade or cancel within their first terms."""
    seg = plan_segments.select(SUB, "plan_id", "plan_start_date", F.date_sub("plan_end_date", 1).alias("_last"))
    first = lookup_containing(seg, coverage.select(SUB, "start_date"), SUB, ("plan_start_date", "_last"), "start_date", ["plan_id"])
    length = (terms * term_days("billing_period_months")).cast("int")
    starts = first.join(plans.select("plan_id", "billing_period_months"), "plan_id").select(
        SUB, "plan_id", "start_date", F.date_add("start_date", length).alias("window_end"))
    marks = changes.where(F.col("change_kind").isin("upgrade", "downgrade")).select(
        SUB, F.col("change_kind").alias("mark"), F.col("requested_date").alias("day")).unionByName(
        events.where("is_churn_event").select(SUB, F.lit("cancel").alias("mark"), event_day().alias("day"))).distinct()
    inside = (F.col("day") >= F.col("start_date")) & (F.col("day") < F.col("window_end"))
    seen = lambda mark: F.coalesce(F.max(inside & (F.col("mark") == mark)), F.lit(False)).alias(mark)
    each = starts.join(marks, SUB, "left").groupBy(SUB, "plan_id", "start_date", "window_end").agg(
        seen("upgrade"), seen("downgrade"), seen("cancel"))
    counts = each.groupBy("plan_id").agg(
        F.count("*").alias("subscriptions"),
        F.count_if(F.date_sub("window_end", 1) <= F.lit(_date(as_of))).alias("completed_subscriptions"),
        F.count_if("upgrade").alias("upgraded"), F.count_if("downgrade").alias("downgraded"), F.count_if("cancel").alias("canceled"))
    return counts.select("*", exact_ratio("upgraded", "subscriptions").alias("upgrade_share"),
                         exact_ratio("downgraded", "subscriptions").alias("downgrade_share"),
                         exact_ratio("canceled", "subscriptions").alias("cancel_share"))


# ------------------------------------------------------------------ invoices

def proration_impact(enriched: DataFrame) -> DataFrame:
    """Recurring, proration credit, proration charge, adjustment and net amounts by issue month."""
    t, a = F.col("line_type"), F.col("amount")
    lines = enriched.where(F.col("issued_at").isNotNull())
    return lines.groupBy(month_start(F.to_date("issued_at")).alias("month")).agg(
        _sum_money(F.when(t == "recurring_charge", a)).alias("recurring_amount"),
        _sum_money(F.when(t == "proration_credit", a)).alias("proration_credit_amount"),
        _sum_money(F.when(t == "proration_charge", a)).alias("proration_charge_amount"),
        _sum_money(F.when(t == "adjustment", a)).alias("adjustment_amount"),
        _sum_money(a).alias("net_amount"))


def payment_timing(invoices: DataFrame) -> DataFrame:
    """Invoices, paid and uncollectible amounts and mean days to payment by issue month."""
    s = F.col("invoice_status")
    paid_known = (s == "paid") & F.col("paid_at").isNotNull()
    return invoices.groupBy(month_start(F.to_date("issued_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        _sum_money(F.when(s == "paid", F.col("total_amount"))).alias("paid_amount"),
        _sum_money(F.when(s == "uncollectible", F.col("total_amount"))).alias("uncollectible_amount"),
        F.avg(F.when(paid_known, F.col("days_to_payment").cast("double"))).alias("avg_days_to_payment"))


def payment_delay_quantiles(invoices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days to payment by issue month.

    ``percentile_approx`` keeps a bounded summary per month (relative rank
    error 1/accuracy), merged across tasks instead of sorting each month.
    """
    paid = invoices.where((F.col("invoice_status") == "paid") & F.col("paid_at").isNotNull())
    q = F.percentile_approx("days_to_payment", [0.5, 0.9, 0.99], accuracy)
    m = paid.groupBy(month_start(F.to_date("issued_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("paid_invoices"), q.alias("q"))
    return m.select("month", "paid_invoices", F.col("q")[0].cast("int").alias("p50_days"),
                    F.col("q")[1].cast("int").alias("p90_days"), F.col("q")[2].cast("int").alias("p99_days"))


def plan_change_flows(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Plan changes and their MRR effect by month, old plan and new plan."""
    from revspine.functions.columns import event_day
    ev = events.where((F.col("event_type") == "plan_changed") & F.col("old_plan_id").isNotNull()
                      & F.col("new_plan_id").isNotNull()).select(
        "old_plan_id", "new_plan_id", month_start(event_day()).alias("month")).where(F.col("month").isNotNull())
    cat = plans.select("plan_id", "mrr_equivalent")
    ev = (ev.join(cat.select(F.col("plan_id").alias("old_plan_id"), F.col("mrr_equivalent").alias("old_mrr")),
                  "old_plan_id", "left")
            .join(cat.select(F.col("plan_id").alias("new_plan_id"), F.col("mrr_equivalent").alias("new_mrr")),
                  "new_plan_id", "left"))
    return ev.groupBy("month", "old_plan_id", "new_plan_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.sum(F.col("new_mrr") - F.col("old_mrr")).cast(MONEY).alias("mrr_effect"))


def customer_revenue_snapshot(customers: DataFrame, on_day: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per customer: MRR and subscriptions on a day, first payment, paid and uncollectible totals.

    ``customers`` is the customer dimension (it carries ``first_paid_date``);
    ``on_day`` holds ``customer_id, customer_mrr, subscription_count`` for the
    day. Invoice totals are aggregated per customer before the join.
    """
    s = F.col("invoice_status")
    inv = invoices.groupBy("customer_id").agg(
        F.sum(F.when(s == "paid", F.col("total_amount"))).alias("paid"),
        F.sum(F.when(s == "uncollectible", F.col("total_amount"))).alias("uncollectible"))
    j = customers.select("customer_id", "customer_segment", "country", "first_paid_date") \
        .join(on_day, "customer_id", "left").join(inv, "customer_id", "left")
    return j.select(
        "customer_id", "customer_segment", "country",
        F.coalesce("customer_mrr", _zero()).cast(MONEY).alias("current_mrr"),
        F.coalesce("subscription_count", F.lit(0)).cast("long").alias("subscriptions"),
        "first_paid_date",
        F.coalesce("paid", _zero()).cast(MONEY).alias("paid_total"),
        F.coalesce("uncollectible", _zero()).cast(MONEY).alias("uncollectible_total"))


def billing_gaps(runs: DataFrame, lines: DataFrame, coverage: DataFrame) -> DataFrame:
    """Maximal runs of active days that no recurring line's ``[start, end)`` covers.

    Works on intervals only. Active runs (ending before the last coverage
    day) and recurring service periods are each merged into maximal runs per
    subscription. Every covered subscription also gets a covered sentinel run
    far in the past, so each covered run is followed by exactly one hole (up
    to the next covered run, or open) and a subscription without lines is one
    open hole. Intersecting holes with active runs gives each maximal
    uncovered run once.
    """
    cov_end = coverage.select(SUB, "active_to_date")
    active = runs.where(F.col("daily_status") == "active").join(cov_end, SUB).select(
        SUB, F.col("run_from").alias("lo"),
        F.least(F.col("run_to"), F.date_sub("active_to_date", 1)).alias("hi")).where(F.col("lo") <= F.col("hi"))
    active = merge_adjacent(active, SUB, "lo", "hi")
    sentinel = F.lit("0001-01-01").cast("date")
    covered = lines.where(F.col("line_type") == "recurring_charge").select(
        SUB, F.col("service_period_start").alias("lo"), F.date_sub("service_period_end", 1).alias("hi")
    ).where(F.col("lo") <= F.col("hi")).unionByName(
        cov_end.select(SUB, sentinel.alias("lo"), sentinel.alias("hi"))).groupBy(SUB, "lo").agg(F.max("hi").alias("hi"))
    covered = merge_adjacent(covered, SUB, "lo", "hi")
    w = Window.partitionBy(SUB).orderBy("lo")
    holes = covered.select(SUB, F.date_add("hi", 1).alias("h_lo"),
                           F.date_sub(F.lead("lo").over(w), 1).alias("h_hi")).where(
        F.col("h_hi").isNull() | (F.col("h_lo") <= F.col("h_hi")))
    pieces = overlaps(active, holes, SUB, ("lo", "hi"), ("h_lo", "h_hi"), [], [])
    gaps = pieces.select(SUB, F.col("piece_from").alias("gap_start"), F.col("piece_to").alias("gap_end"))
    return gaps.select(
        SUB, "gap_start", "gap_end", (F.datediff("gap_end", "gap_start") + 1).cast("int").alias("gap_days"))


# ------------------------------------------------------------------ growth efficiency and leakage

def quick_ratio_monthly(bridge: DataFrame) -> DataFrame:
    """SaaS quick ratio per month: (new + expansion) / |contraction + churn|.

    Built on an MRR bridge (prior-close basis recommended, where new and churn
    are visible). Null when nothing was lost.
    """
    gained = (F.col("new_mrr") + F.col("expansion_mrr")).cast(MONEY)
    lost = (-(F.col("contraction_mrr") + F.col("churn_mrr"))).cast(MONEY)
    return bridge.select("month", gained.alias("gained_mrr"), lost.alias("lost_mrr")).select(
        "month", "gained_mrr", "lost_mrr", exact_ratio("gained_mrr", "lost_mrr").alias("quick_ratio"))


def dunning_recovery(events: DataFrame) -> DataFrame:
    """Payment failures per month and how many recovered, and how fast.

    Each ``payment_failed`` event (exact type, dated by effective date, else
    day of occurrence) recovers on the least day, on or after it, of a
    ``payment_recovered`` event of the same subscription. Failures are counted
    per day first, so each subscription has one row per day when its days are
    read from the last to the first.
    """
    kind = F.col("event_type")
    dated = events.select(SUB, "event_id", "event_type", event_day().alias("day")).where(
        F.col("day").isNotNull() & kind.isin("payment_failed", "payment_recovered")).distinct()
    daily = dated.groupBy(SUB, "day").agg(
        F.count_if(kind == "payment_failed").alias("n"),
        F.max(F.when(kind == "payment_recovered", F.col("day"))).alias("recovery"))
    from_last = Window.partitionBy(SUB).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    failed = daily.withColumn("recovered_on", F.last("recovery", ignorenulls=True).over(from_last)).where("n > 0")
    recovered = F.coalesce(F.sum(F.when(F.col("recovered_on").isNotNull(), F.col("n"))), F.lit(0))
    waited = F.sum(F.datediff("recovered_on", "day") * F.col("n"))
    return failed.groupBy(month_start("day").alias("month")).agg(
        F.sum("n").alias("failures"), recovered.alias("recovered"), exact_ratio(waited, recovered).alias("avg_days_to_recovery"),
    ).select("month", "failures", "recovered", exact_ratio("recovered", "failures").alias("recovery_rate"),
             "avg_days_to_recovery")


def arr_by_frequency(closing_by_plan: DataFrame, plans: DataFrame) -> DataFrame:
    """Closing MRR and annual recurring revenue (12 × MRR) per month and billing frequency."""
    cat = plans.select("plan_id", "billing_frequency")
    j = closing_by_plan.join(cat, "plan_id", "left")
    return j.groupBy("month", "billing_frequency").agg(F.sum("closing").cast(MONEY).alias("closing_mrr")).select(
        "month", "billing_frequency", "closing_mrr", (F.col("closing_mrr") * 12).cast(MONEY).alias("arr"))


def revenue_leakage(gaps: DataFrame, runs: DataFrame) -> DataFrame:
    """Billing gaps valued at the MRR earned on their days, per subscription and month.

    ``uncovered_days`` counts gap days in the month; ``leaked_amount`` is the
    sum of MRR over those days divided by 30 (a month's value spread over a
    30-day month), rounded to cents. Gaps and runs are intersected by a sweep
    per subscription; only the overlapping pieces are split by month.
    """
    found = overlaps(runs, gaps, "subscription_id", ("run_from", "run_to"), ("gap_start", "gap_end"), ["mrr"], [])
    pieces = found.select("subscription_id", "mrr", F.col("piece_from").alias("run_from"),
                          F.col("piece_to").alias("run_to"))
    from revspine.operators.revenue import run_months
    rm = run_months(pieces)
    days = F.datediff("hi", "lo") + 1
    return rm.groupBy("subscription_id", "month").agg(
        F.sum(days).cast("long").alias("uncovered_days"),
        F.round(F.sum(F.col("mrr") * days) / 30, 2).cast(MONEY).alias("leaked_amount"))


def mrr_bridge_by_segment(movements: DataFrame, customers: DataFrame,
                          by=("customer_segment", "country")) -> DataFrame:
    """The MRR bridge per month and customer attributes (values as stored, null its own group).

    Movements have one row per customer and month, so the attribute join is
    keyed on customers with a bounded number of months each.
    """
    j = movements.join(_per_customer(customers.select("customer_id", *by)), "customer_id", "left")
    return j.groupBy("month", *by).agg(*_bridge_aggs()).select("month", *by, *BRIDGE_COLS[1:])


def subscription_lifetime(runs: DataFrame, subscriptions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per subscription: days spent in each status over its whole covered life,
    and what its invoices brought in (paid) or failed to (uncollectible).

    Status days are summed from run lengths, invoice totals per subscription
    before the join; subscriptions without a start time are absent.
    """
    length = F.datediff("run_to", "run_from") + 1
    st = F.col("daily_status")
    days = runs.groupBy(SUB).agg(*[
        F.coalesce(F.sum(F.when(st == s, length)), F.lit(0)).cast("long").alias(f"{s}_days")
        for s in ("active", "paused", "delinquent", "canceled")])
    s = F.col("invoice_status")
    inv = invoices.groupBy(SUB).agg(
        F.sum(F.when(s == "paid", F.col("total_amount"))).alias("paid"),
        F.sum(F.when(s == "uncollectible", F.col("total_amount"))).alias("uncollectible"))
    base = subscriptions.select(SUB, "customer_id", "start_date")
    j = base.join(days, SUB, "left").join(inv, SUB, "left")
    return j.select(
        SUB, "customer_id", "start_date",
        *[F.coalesce(f"{s}_days", F.lit(0)).cast("long").alias(f"{s}_days")
          for s in ("active", "paused", "delinquent", "canceled")],
        F.coalesce("paid", _zero()).cast(MONEY).alias("paid_total"),
        F.coalesce("uncollectible", _zero()).cast(MONEY).alias("uncollectible_total"))
