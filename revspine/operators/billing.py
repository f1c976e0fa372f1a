"""Billing rules applied to whole tables: contract value, terms, plan-change
scheduling, proration, recurring charges, invoice totals and state replay.

A term lasts 30 days for a one-month plan, 360 for a twelve-month plan and
30 days per month otherwise ("30/360": real days, never calendar months).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revspine.functions.columns import event_day, money, term_days
from revspine.functions.intervals import lookup_containing, overlaps
from revspine.schemas import MONEY
from revspine.operators.temporal import _date

SUB = "subscription_id"


def normalize_contract_value(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Monthly contract value of every subscription from its current plan.

    ``price_per_period / billing_period_months`` rounded half away from zero
    to cents; null for a missing plan or a zero/null period length.
    """
    cat = plans.select("plan_id", "billing_period_months", "price_per_period")
    j = subs.select(SUB, "plan_id").join(cat, "plan_id", "left")
    return j.select(SUB, "plan_id", "billing_period_months", "price_per_period",
                    money(F.try_divide(F.col("price_per_period"), F.col("billing_period_months"))).alias("monthly_value"))


def billing_periods(coverage: DataFrame, plans: DataFrame, events: DataFrame) -> DataFrame:
    """Billing terms of each subscription inside its coverage, restarted by reactivations.

    Chains start on the start date and on each reactivation day after it. A
    chain's terms start every term length; a term ends at its length or at the
    next chain's start, whichever is first. Terms starting on or after the end
    of coverage are dropped; ``term_index`` counts the kept terms from 0.
    The term length comes from the snapshot plan (no plan or no period length, no terms).
    """
    cat = plans.select("plan_id", "billing_period_months")
    cov = coverage.join(cat.where("billing_period_months > 0"), "plan_id").select(
        SUB, "start_date", "active_to_date", term_days("billing_period_months").alias("term_len"))
    react = events.where(F.col("event_type") == "reactivated").select(SUB, event_day().alias("chain_start"))
    starts = cov.select(SUB, F.col("start_date").alias("chain_start")).unionByName(
        react.join(cov.select(SUB, "start_date"), SUB)
             .where(F.col("chain_start") > F.col("start_date")).select(SUB, "chain_start"))
    chains = starts.distinct().join(cov, SUB)
    w = Window.partitionBy(SUB).orderBy("chain_start")
    chains = chains.withColumn("next_start", F.lead("chain_start").over(w))
    limit = F.least(F.col("next_start"), F.col("active_to_date"))
    n_terms = F.ceil(F.datediff(limit, F.col("chain_start")) / F.col("term_len")).cast("int")
    terms = (chains.withColumn("n", n_terms).where(F.col("n") > 0)
                   .select(SUB, "chain_start", "next_start", "term_len",
                           F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("k")))
    start = F.date_add(F.col("chain_start"), (F.col("k") * F.col("term_len")).cast("int"))
    terms = terms.select(SUB, "term_len", "next_start", start.alias("term_start"))
    by_start = Window.partitionBy(SUB).orderBy("term_start")
    return terms.select(
        SUB, (F.row_number().over(by_start) - 1).cast("int").alias("term_index"), "term_start",
        F.least(F.date_add("term_start", F.col("term_len")), F.col("next_start")).alias("term_end"))


def upgrade_options(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Every dearer catalogue plan with the same period length as the current plan.

    The catalogue is joined on period length, with the price comparison as a
    residual condition.
    """
    cat = plans.select("plan_id", "billing_period_months", "price_per_period")
    cur = subs.select(SUB, F.col("plan_id").alias("current_plan_id")).join(
        cat.select(F.col("plan_id").alias("current_plan_id"), F.col("billing_period_months").alias("m"),
                   F.col("price_per_period").alias("cur_price")), "current_plan_id")
    opt = cat.select(F.col("plan_id").alias("option_plan_id"), F.col("billing_period_months").alias("m"),
                     F.col("price_per_period").alias("opt_price"))
    j = cur.join(opt, (cur["m"] == opt["m"]) & (opt["opt_price"] > cur["cur_price"]))
    return j.select(SUB, "current_plan_id", "option_plan_id",
                    (F.col("opt_price") - F.col("cur_price")).cast(MONEY).alias("price_delta"))


def _plan_pair(events: DataFrame, plans: DataFrame, cols: list[str]) -> DataFrame:
    cat = plans.select("plan_id", *cols)
    old = cat.select(F.col("plan_id").alias("old_plan_id"), *[F.col(c).alias(f"old_{c}") for c in cols])
    new = cat.select(F.col("plan_id").alias("new_plan_id"), *[F.col(c).alias(f"new_{c}") for c in cols])
    return events.join(old, "old_plan_id").join(new, "new_plan_id")


def with_term(terms: DataFrame, rows: DataFrame, day_col: str) -> DataFrame:
    """``rows`` with ``term_start`` and ``term_end`` of the billing term containing ``day_col``.

    Terms of a subscription do not overlap, so a sort sweep finds the term of
    each of its days (see ``lookup_containing``), however many rows share a day.
    Rows no term contains get nulls.
    """
    t = terms.select(SUB, "term_start", "term_end", F.date_sub("term_end", 1).alias("_last"))
    found = lookup_containing(t, rows.select(SUB, day_col).distinct(), SUB, ("term_start", "_last"), day_col,
                              ["term_start", "term_end"])
    return rows.join(found, [SUB, day_col], "left")


def schedule_plan_changes(events: DataFrame, plans: DataFrame, terms: DataFrame) -> DataFrame:
    """Label plan changes by MRR and date when each takes effect.

    Upgrades (dearer) and laterals (equal MRR) apply on the request day, the
    UTC date of ``occurred_at``. Downgrades apply at the end of the billing term
    containing the request day, null when no term contains it.
    """
    ev = events.where((F.col("event_type") == "plan_changed") & F.col("occurred_at").isNotNull())
    ev = _plan_pair(ev.select("event_id", SUB, "old_plan_id", "new_plan_id", "occurred_at"), plans, ["mrr_equivalent"])
    kind = (F.when(F.col("new_mrr_equivalent") > F.col("old_mrr_equivalent"), "upgrade")
             .when(F.col("new_mrr_equivalent") < F.col("old_mrr_equivalent"), "downgrade")
             .otherwise("lateral"))
    ch = ev.select("event_id", SUB, "old_plan_id", "new_plan_id", kind.alias("change_kind"),
                   F.to_date("occurred_at").alias("requested_date"))
    j = with_term(terms, ch, "requested_date")
    applies = F.when(F.col("change_kind") == "downgrade", F.col("term_end")).otherwise(F.col("requested_date"))
    return j.select("event_id", SUB, "old_plan_id", "new_plan_id", "change_kind", "requested_date",
                    applies.alias("applies_date"))


def proration_lines(changes: DataFrame, plans: DataFrame, terms: DataFrame) -> DataFrame:
    """A credit and a charge line for each immediate upgrade within one period length.

    For the rest of the term containing the change day: the credit is
    ``-(old price × remaining / term length)`` on the old plan and the charge
    ``new price × remaining / term length`` on the new, each rounded half away
    from zero to cents. Downgrades and laterals give none.
    """
    up = changes.where(F.col("change_kind") == "upgrade").select(
        "event_id", SUB, "old_plan_id", "new_plan_id", "applies_date")
    up = _plan_pair(up, plans, ["billing_period_months", "price_per_period"]).where(
        (F.col("old_billing_period_months") == F.col("new_billing_period_months")) & (F.col("old_billing_period_months") > 0))
    j = with_term(terms, up, "applies_date").where(F.col("term_end").isNotNull())
    remaining = F.datediff("term_end", "applies_date")
    length = term_days("old_billing_period_months")
    credit = money(-(F.col("old_price_per_period") * remaining / length))
    charge = money(F.col("new_price_per_period") * remaining / length)
    pair = F.array(
        F.struct(F.lit("proration_credit").alias("line_type"), F.col("old_plan_id").alias("plan_id"),
                 credit.alias("amount")),
        F.struct(F.lit("proration_charge").alias("line_type"), F.col("new_plan_id").alias("plan_id"),
                 charge.alias("amount")))
    return j.select("event_id", SUB, F.col("applies_date").alias("service_period_start"),
                    F.col("term_end").alias("service_period_end"), F.inline(pair)).select(
        "event_id", SUB, "line_type", "plan_id", "amount", "service_period_start", "service_period_end")


def recurring_charge_lines(terms: DataFrame, plan_segments: DataFrame, plans: DataFrame) -> DataFrame:
    """One full-price recurring line per term, on the plan in force when it starts.

    The plan segment containing each term start is found by a sweep per
    subscription (plan segments do not overlap), not by pairing terms with
    segments.
    """
    seg = plan_segments.select(SUB, "plan_id", "plan_start_date", F.date_sub("plan_end_date", 1).alias("_last"))
    t = terms.select(SUB, "term_index", "term_start", "term_end")
    j = overlaps(seg, t, SUB, ("plan_start_date", "_last"), ("term_start", "term_start"), ["plan_id"],
                 ["term_index", "term_start", "term_end"])
    cat = plans.select("plan_id", "plan_name", "price_per_period")
    j = j.join(cat, "plan_id")
    return j.select(SUB, "term_index", "plan_id", F.col("price_per_period").alias("amount"),
                    F.lit(1).alias("quantity"), F.col("term_start").alias("service_period_start"),
                    F.col("term_end").alias("service_period_end"),
                    F.concat(F.col("plan_name"), F.lit(" - Recurring")).alias("description"))


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Invoice totals and service periods rebuilt from staged lines (headers not needed)."""
    return lines.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("total_amount"),
        F.min("service_period_start").alias("invoice_period_start"),
        F.max("service_period_end").alias("invoice_period_end"))


def current_state(events: DataFrame, as_of) -> DataFrame:
    """Each subscription's status, plan, start and cancel time replayed from its events.

    Events dated after ``as_of`` do not apply yet. Events are ordered by day,
    occurrence time (unknown first) and event id; a single aggregation per
    subscription picks the last event of each kind with ``max_by``.
    """
    t = F.col("event_type")
    e = events.select(SUB, "event_id", "occurred_at", "event_type", "new_plan_id",
                      event_day().alias("day")).where(F.col("day") <= F.lit(_date(as_of)))
    order = F.struct(F.col("day"), F.col("occurred_at").isNotNull(),
                     F.coalesce(F.col("occurred_at"), F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())),
                     F.col("event_id"))
    status = (F.when(t.isin("created", "resumed", "reactivated"), "active")
               .when(t == "paused", "paused")
               .when(t.isin("canceled", "churned"), "canceled"))
    plan_event = t.isin("created", "plan_changed") & F.col("new_plan_id").isNotNull()
    cancel_event = t.isin("canceled", "churned")
    agg = e.groupBy(SUB).agg(
        F.max_by(status, F.when(status.isNotNull(), order)).alias("status"),
        F.max_by(F.col("new_plan_id"), F.when(plan_event, order)).alias("plan_id"),
        F.min(F.when(t == "created", F.col("occurred_at"))).alias("started_at"),
        F.max_by(F.col("occurred_at"), F.when(cancel_event, order)).alias("last_cancel_at"))
    return agg.select(SUB, "status", "plan_id", "started_at",
                      F.when(F.col("status") == "canceled", F.col("last_cancel_at")).alias("canceled_at"))
