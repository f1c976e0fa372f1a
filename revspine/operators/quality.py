"""Data-quality checks and billing audits.

Every check returns its violating rows, so an empty result means pass.
Audits of the daily MRR fact work on its interval form (``fct_mrr_runs``:
one row per run of constant subscription, status, plan and MRR) and turn only
the violating part of a run into day rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revspine.functions.columns import event_day, money
from revspine.functions.copies import mark_repeats
from revspine.functions.intervals import explode_runs, merge_adjacent, overlaps
from revspine.schemas import MONEY

SUB = "subscription_id"
OPEN_END = "9999-12-31"

# Event types the lifecycle log accepts.
ACCEPTED_EVENT_TYPES = ["created", "canceled", "paused", "resumed", "plan_changed",
                        "payment_failed", "payment_recovered", "reactivated"]


def _c(expr) -> Column:
    return F.expr(expr) if isinstance(expr, str) else expr


# ------------------------------------------------------------------ generic checks

def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose column is null, unchanged."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values held by more than one row, with their row counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
              .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def check_unique_combination(df: DataFrame, cols: list[str]) -> DataFrame:
    """Column combinations held by more than one row; null is a value like any other.

    Only rows that may repeat are shuffled and counted.
    """
    return mark_repeats(df.select(*cols), cols).where("_again").groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_accepted_values(df: DataFrame, col: str, values: list[str]) -> DataFrame:
    """Distinct non-null values outside ``values`` (exact comparison), with row counts."""
    c = F.col(col)
    return (df.where(c.isNotNull() & ~c.isin(*values)).groupBy(c.alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-null foreign keys with no parent row, with child row counts.

    Child rows are counted per value before the anti-join, so a value held by
    a large share of rows is one row when it is shuffled.
    """
    counts = (child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
                   .agg(F.count(F.lit(1)).alias("n")))
    keys = parent.select(F.col(key).alias("value"))
    return counts.join(keys, "value", "left_anti")


def check_expression(df: DataFrame, expr, where=None) -> DataFrame:
    """Rows in scope where the predicate is false; a null predicate passes,
    a null scope leaves the row out."""
    predicate = _c(expr)
    scope = _c(where) if where is not None else F.lit(True)
    return df.where(scope & ~predicate)


def rule_status(failures: Column, severity: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(severity)


def quality_report(rules: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """One row per rule: ``rule_id``, failure count and pass, warn or error.

    ``rules`` holds ``(rule_id, violations, severity)``; severity defaults to
    error.
    """
    parts = []
    for rule_id, violations, severity in rules:
        parts.append(violations.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(rule_id).alias("rule_id"), "failures",
            rule_status(F.col("failures"), F.lit(severity or "error")).alias("status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_data_report(raw: dict[str, DataFrame]) -> DataFrame:
    """``rule_id, failures, status`` of the raw tables' rules, with one scan per table.

    Rules on rows, on repeated ids and on missing parents are counted together: each
    table is summed per id, and child tables meet their parents' ids in one join.
    """
    def other_than(column: str, values: list[str]) -> Column:
        return F.collect_set(F.when(~F.col(column).isin(values), F.col(column)))

    def rows(counts: DataFrame, rules: list[tuple[str, Column, str]]) -> DataFrame:
        found = counts.agg(*[F.coalesce(failures, F.lit(0)).cast("long").alias(f"r{i}") for i, (_, failures, _) in enumerate(rules)])
        return found.select(F.inline(F.array(*[F.struct(
            F.lit(rule).alias("rule_id"), F.col(f"r{i}").alias("failures"), rule_status(F.col(f"r{i}"), F.lit(severity)).alias("status"))
            for i, (rule, _, severity) in enumerate(rules)])))

    def values(sets: str) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_list(sets))))

    customers = raw["raw_customers"].groupBy("customer_id").agg(
        F.count("customer_id").alias("n"), F.count_if(F.col("customer_segment").isNull()).alias("no_segment"))
    subs = raw["raw_subscriptions"].groupBy(SUB).agg(F.count_if(F.col("start_at").isNull()).alias("no_start"))
    events = raw["raw_subscription_events"].groupBy(SUB).agg(other_than("event_type", ACCEPTED_EVENT_TYPES).alias("types"))
    invoices = raw["raw_invoices"].groupBy("invoice_id").agg(
        other_than("status", ["paid", "uncollectible"]).alias("statuses"),
        F.count_if((F.col("status") == "paid") & (F.col("paid_at") < F.col("issued_at"))).alias("paid_early"))
    lines = raw["raw_invoice_lines"].groupBy("invoice_id").agg(F.count("*").alias("lines"))
    orphan = F.count_if(F.col("types").isNotNull() & F.col("no_start").isNull() & F.col(SUB).isNotNull())
    return rows(customers, [
        ("customers_id_unique", F.count_if(F.col("n") > 1), "error"), ("segment_not_null", F.sum("no_segment"), "warn"),
    ]).unionByName(rows(events.join(subs, SUB, "full"), [
        ("subs_start_not_null", F.sum("no_start"), "error"), ("event_type_accepted", values("types"), "error"),
        ("events_sub_fk", orphan, "error"),
    ])).unionByName(rows(lines.join(invoices, "invoice_id", "full"), [
        ("lines_invoice_fk", F.count_if(F.col("lines").isNotNull() & F.col("paid_early").isNull() & F.col("invoice_id").isNotNull()), "error"),
        ("invoice_status_accepted", values("statuses"), "error"), ("paid_after_issue", F.sum("paid_early"), "warn"),
    ]))


# ------------------------------------------------------------------ invoice audits

def audit_invoice_totals(invoices: DataFrame, lines: DataFrame, tol: float = 0.01) -> DataFrame:
    """Invoices whose header total differs from the sum of their lines by more than ``tol``."""
    sums = lines.groupBy("invoice_id").agg(F.sum("amount").alias("lines_sum"))
    j = invoices.where(F.col("total_amount").isNotNull()).select("invoice_id", "total_amount").join(
        sums, "invoice_id", "left")
    lines_total = F.coalesce(F.col("lines_sum"), F.lit(0)).cast(MONEY)
    out = j.select("invoice_id", F.col("total_amount").alias("invoice_total"), lines_total.alias("lines_total"))
    out = out.withColumn("diff", (F.col("invoice_total") - F.col("lines_total")).cast(MONEY))
    return out.where(F.abs(F.col("diff")) > F.lit(tol))


def audit_plan_change_ids(events: DataFrame) -> DataFrame:
    """Plan-change events (exact type) lacking the old or the new plan id."""
    return events.where((F.col("event_type") == "plan_changed")
                        & (F.col("old_plan_id").isNull() | F.col("new_plan_id").isNull())).select(
        "event_id", SUB, "customer_id", "occurred_at", "effective_date", "old_plan_id", "new_plan_id")


def audit_proration_pairs(changes: DataFrame, lines: DataFrame) -> DataFrame:
    """Upgraded subscriptions with a missing credit, missing charge, positive
    credit or negative charge (the first that applies is the reason)."""
    upgraded = changes.where(F.col("change_kind") == "upgrade").select(SUB).distinct()
    t, a = F.col("line_type"), F.col("amount")
    stats = lines.groupBy(SUB).agg(
        F.count_if(t == "proration_credit").alias("credit_lines"),
        F.count_if(t == "proration_charge").alias("charge_lines"),
        F.count_if((t == "proration_credit") & (a > 0)).alias("pos_credit"),
        F.count_if((t == "proration_charge") & (a < 0)).alias("neg_charge"))
    j = upgraded.join(stats, SUB, "left").select(
        SUB, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
               for c in ("credit_lines", "charge_lines", "pos_credit", "neg_charge")])
    reason = (F.when(F.col("credit_lines") == 0, "missing_credit")
               .when(F.col("charge_lines") == 0, "missing_charge")
               .when(F.col("pos_credit") > 0, "positive_credit")
               .when(F.col("neg_charge") > 0, "negative_charge"))
    return j.select(SUB, "credit_lines", "charge_lines", reason.alias("failure_reason")).where(
        F.col("failure_reason").isNotNull())


# ------------------------------------------------------------------ fact audits (interval form)

def _days(runs: DataFrame, lo: Column, hi: Column, cols: list) -> DataFrame:
    clipped = runs.select(*cols, lo.alias("run_from"), hi.alias("run_to"))
    return explode_runs(clipped)


FACT_COLS = ["date_day", SUB, "customer_id", "plan_id", "daily_status", "mrr"]


def audit_negative_mrr(fact: DataFrame) -> DataFrame:
    """Daily fact rows with negative MRR: a guard that stays empty."""
    return fact.where(F.col("mrr") < 0).select(*FACT_COLS)


def audit_mrr_price(runs: DataFrame, plans: DataFrame) -> DataFrame:
    """Active days of monthly and annual plans whose MRR is more than 0.01 away
    from price ÷ months (exact quotient); ``expected_mrr`` is it rounded to cents."""
    cat = plans.where(F.col("billing_period_months").isin(1, 12)).select(
        "plan_id", (F.col("price_per_period") / F.col("billing_period_months")).alias("q"))
    bad = (runs.where(F.col("daily_status") == "active").join(cat, "plan_id")
               .where(F.abs(F.col("mrr") - F.col("q")) > F.lit(0.01)))
    days = _days(bad, F.col("run_from"), F.col("run_to"), [SUB, "plan_id", "mrr", money("q").alias("expected_mrr")])
    return days.select("date_day", SUB, "plan_id", "mrr", "expected_mrr")


def audit_cancel_stops_mrr(runs: DataFrame, subs: DataFrame) -> DataFrame:
    """Positive MRR on or after the snapshot's cancel date, whatever its status."""
    cancels = subs.where(F.col("canceled_at").isNotNull()).select(SUB, F.to_date("canceled_at").alias("cancel_date"))
    j = runs.where(F.col("mrr") > 0).join(cancels, SUB)
    days = _days(j, F.greatest("run_from", "cancel_date"), F.col("run_to"),
                 [SUB, "cancel_date", "daily_status", "mrr"])
    return days.select("date_day", SUB, "cancel_date", "daily_status", "mrr")


def audit_downgrade_timing(runs: DataFrame, changes: DataFrame, plans: DataFrame) -> DataFrame:
    """Active days between a downgrade's request and its effective day whose MRR
    is not the old plan's ``mrr_equivalent``.

    A deferred downgrade waits until the end of the term it was requested in,
    so the windows of one subscription that end on the same day nest, and
    windows ending on different days do not meet. Active runs are swept
    against the merged window per (subscription, end day); only the pieces
    inside a window are then matched with the downgrades of that window.
    """
    cat = plans.select(F.col("plan_id").alias("old_plan_id"),
                                          F.col("mrr_equivalent").alias("expected_mrr"))
    down = (changes.where((F.col("change_kind") == "downgrade") & F.col("applies_date").isNotNull()
                          & (F.col("requested_date") < F.col("applies_date")))
                   .select("event_id", SUB, "old_plan_id", "requested_date", "applies_date")
                   .join(cat, "old_plan_id"))
    merged = down.groupBy(SUB, "applies_date").agg(F.min("requested_date").alias("w_from")).select(
        SUB, "applies_date", "w_from", F.date_sub("applies_date", 1).alias("w_to"))
    active = runs.where(F.col("daily_status") == "active")
    pieces = overlaps(active, merged, SUB, ("run_from", "run_to"), ("w_from", "w_to"), ["mrr"], ["applies_date"])
    j = pieces.join(down, [SUB, "applies_date"]).where(
        (F.col("piece_to") >= F.col("requested_date")) & (F.col("mrr") != F.col("expected_mrr")))
    days = _days(j, F.greatest("piece_from", "requested_date"), F.col("piece_to"),
                 ["event_id", SUB, "mrr", "expected_mrr"])
    return days.select("event_id", "date_day", SUB, "mrr", "expected_mrr")


def event_windows(events: DataFrame, open_type: str, close_type: str) -> DataFrame:
    """Windows ``[open_day, close_day)`` from an opening event to the least day,
    on or after it, of a closing event of the same subscription (null = open).

    Events are dated by effective date, else occurrence day; undated events are
    ignored and types match exactly. Days are first reduced to distinct
    (subscription, day, kind) marks, then one window per subscription finds
    each opening's next closing day: no pairing of openings with closings.
    """
    dated = events.select(SUB, "event_type", event_day().alias("day")).where(F.col("day").isNotNull())
    marks = dated.where(F.col("event_type").isin(open_type, close_type)).select(
        SUB, "day", (F.col("event_type") == close_type).cast("int").alias("is_close")).distinct()
    ahead = Window.partitionBy(SUB).orderBy("day", "is_close").rowsBetween(Window.currentRow,
                                                                           Window.unboundedFollowing)
    nxt = F.first(F.when(F.col("is_close") == 1, F.col("day")), ignorenulls=True).over(ahead)
    return marks.select(SUB, F.col("day").alias("open_day"), nxt.alias("close_day"), "is_close").where(
        F.col("is_close") == 0).drop("is_close")


def _merged_windows(windows: DataFrame) -> DataFrame:
    """Non-empty windows as closed runs, overlapping ones merged (open end = far future)."""
    closed = windows.select(
        SUB, F.col("open_day").alias("lo"),
        F.coalesce(F.date_sub("close_day", 1), F.lit(OPEN_END).cast(T.DateType())).alias("hi"),
    ).where(F.col("lo") <= F.col("hi"))
    return merge_adjacent(closed, SUB, "lo", "hi")


def _inside(runs: DataFrame, windows: DataFrame, reason: str | None) -> DataFrame:
    """Days of positive-MRR runs that fall inside the (merged) windows."""
    w = _merged_windows(windows)
    r = runs.where(F.col("mrr") > 0)
    pieces = overlaps(r, w, SUB, ("run_from", "run_to"), ("lo", "hi"), ["daily_status", "mrr"], [])
    cols = [SUB, "daily_status", "mrr"] + ([F.lit(reason).alias("failure_reason")] if reason else [])
    return _days(pieces, F.col("piece_from"), F.col("piece_to"), cols)


def _active_without_mrr(runs: DataFrame, bounds: DataFrame, parts: list[tuple[Column, Column, str]]) -> DataFrame:
    """Active days without MRR in the parts ``(first day, last day, reason)`` of each run, in one pass over the runs."""
    r = runs.where((F.col("daily_status") == "active") & (F.col("mrr") <= 0))
    pieces = r.join(bounds, SUB).select(SUB, "daily_status", "mrr", F.inline(F.array(*[
        F.struct(lo.alias("lo"), hi.alias("hi"), F.lit(reason).alias("failure_reason")) for lo, hi, reason in parts])))
    return _days(pieces.where("lo <= hi"), F.col("lo"), F.col("hi"), [SUB, "daily_status", "mrr", "failure_reason"])


def audit_pause_mrr(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Positive MRR inside pause windows, and active days without MRR before a pause."""
    windows = event_windows(events, "paused", "resumed")
    during = _inside(runs, windows, "mrr_during_pause")
    last_open = windows.groupBy(SUB).agg(F.max("open_day").alias("last_open"))
    before = _active_without_mrr(runs, last_open, [
        (F.col("run_from"), F.least("run_to", F.date_sub("last_open", 1)), "no_mrr_before_pause")])
    cols = ["date_day", SUB, "failure_reason", "daily_status", "mrr"]
    return during.select(*cols).unionByName(before.select(*cols))


def audit_reactivation_mrr(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Positive MRR while canceled (until reactivation), and active days without
    MRR before a cancel or on or after a reactivation."""
    windows = event_windows(events, "canceled", "reactivated")
    during = _inside(runs, windows, "mrr_while_canceled")
    bounds = windows.groupBy(SUB).agg(F.max("open_day").alias("last_open"), F.min("close_day").alias("first_close"))
    reactivated = F.when(F.col("first_close").isNotNull(), F.greatest("run_from", "first_close"))
    around = _active_without_mrr(runs, bounds, [
        (F.col("run_from"), F.least("run_to", F.date_sub("last_open", 1)), "no_mrr_before_cancel"),
        (reactivated, F.col("run_to"), "no_mrr_after_reactivation")])
    cols = ["date_day", SUB, "failure_reason", "daily_status", "mrr"]
    return during.select(*cols).unionByName(around.select(*cols))


def audit_delinquent_mrr(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Positive MRR between a failed payment and its recovery."""
    windows = event_windows(events, "payment_failed", "payment_recovered")
    return _inside(runs, windows, None).select("date_day", SUB, "daily_status", "mrr")


def audit_snapshot_state(subs: DataFrame, state: DataFrame) -> DataFrame:
    """Subscriptions whose snapshot disagrees with the state replayed from their events.

    ``failure_reason`` names the first difference: a side is absent, then the
    status, then the plan.
    """
    snap = subs.select(SUB, F.col("status").alias("snapshot_status"), F.col("plan_id").alias("snapshot_plan_id"), F.lit(True).alias("s"))
    own = state.select(SUB, F.col("status").alias("event_status"), F.col("plan_id").alias("event_plan_id"), F.lit(True).alias("e"))
    reason = (F.when(F.col("s").isNull(), "missing_snapshot").when(F.col("e").isNull(), "missing_events")
               .when(~F.col("snapshot_status").eqNullSafe(F.col("event_status")), "status_differs")
               .when(~F.col("snapshot_plan_id").eqNullSafe(F.col("event_plan_id")), "plan_differs"))
    return snap.join(own, SUB, "full").select(
        SUB, reason.alias("failure_reason"), "snapshot_status", "event_status", "snapshot_plan_id",
        "event_plan_id").where("failure_reason is not null")
