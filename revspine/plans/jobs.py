"""One entry point per query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the six raw tables as ``<table>.parquet``. Jobs that store
results write into a new folder under the session's shared folder
(``spark.checkpoint.dir``) and return what they read back. Default parameters
(as-of day 2025-12-31, reporting period 2025) match the extract's date.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspine.operators import accounting, billing, metrics, outlook, quality, revenue
from revspine.plans import build, catalog, closing, release
from revspine.plans.warehouse import DEFAULT_AS_OF, Warehouse
from revspine.schemas import RAW_TABLES
from revspine.session import new_output_dir, prepare_session
from revspine.sources.raw import read_raw
from revspine.sources.sinks import store
from revspine.streaming import events as streaming

PERIOD_START = dt.date(2025, 1, 1)
PERIOD_END = dt.date(2025, 12, 31)
LATE_CUTOFF = "2025-12-01 00:00:00"

# Rows of a job's result that make its run a failed one.
FAILURES = {"run_warehouse_tests": "status = 'error'", "quality_report": "status = 'error'", "release_marts": "not released"}


def _wh(spark: SparkSession, data_dir: str, **kw) -> Warehouse:
    return Warehouse.from_path(spark, data_dir, **kw)


def _raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    prepare_session(spark)
    return read_raw(spark, data_dir, table)


# ------------------------------------------------------------------ staging
def stage_customers(spark, data_dir):
    """Customers as typed staging rows (copies once, UTC wall-clock creation time)."""
    return _wh(spark, data_dir).stg_customers


def stage_plans(spark, data_dir):
    """The plan catalogue with its billing frequency."""
    return _wh(spark, data_dir).stg_plans


def stage_subscriptions(spark, data_dir):
    """The subscription snapshot, renamed and typed, with cancel and recurring flags."""
    return _wh(spark, data_dir).stg_subscriptions


def stage_events(spark, data_dir):
    """Lifecycle events (copies once) with plan-change, churn and activation flags."""
    return _wh(spark, data_dir).stg_events


def stage_invoices(spark, data_dir):
    """Invoice headers with payment flags and days to payment."""
    return _wh(spark, data_dir).stg_invoices


def stage_invoice_lines(spark, data_dir):
    """Invoice lines (copies once) with recurring, proration, adjustment and credit flags."""
    return _wh(spark, data_dir).stg_invoice_lines


# ------------------------------------------------------------------ temporal
def date_spine(spark, data_dir):
    """Every calendar day the subscription data spans, with month bounds."""
    return _wh(spark, data_dir).date_spine


def coverage_periods(spark, data_dir):
    """Each subscription's closed coverage window (as of 2025-12-31)."""
    return _wh(spark, data_dir).coverage_periods


def status_segments(spark, data_dir):
    """Type-2 status history per subscription."""
    return _wh(spark, data_dir).status_segments


def status_daily(spark, data_dir):
    """One status row per subscription and covered day."""
    return _wh(spark, data_dir).status_daily


def plan_segments(spark, data_dir):
    """Type-2 plan history per subscription."""
    return _wh(spark, data_dir).plan_segments


def plan_daily(spark, data_dir):
    """The plan in force per subscription and covered day."""
    return _wh(spark, data_dir).plan_daily


# ------------------------------------------------------------------ revenue
def contract_mrr_daily(spark, data_dir):
    """Daily contract MRR per subscription."""
    return _wh(spark, data_dir).contract_mrr_daily


def customer_mrr_daily(spark, data_dir):
    """Daily MRR and subscription count per customer."""
    return _wh(spark, data_dir).customer_mrr_daily


def customer_mrr_monthly(spark, data_dir):
    """MRR on each customer's first and last observed day of every month."""
    return _wh(spark, data_dir).customer_mrr_monthly


def mrr_movements(spark, data_dir):
    """Monthly MRR movements per customer on observed days."""
    return _wh(spark, data_dir).mrr_movements


def mrr_movements_prior_close(spark, data_dir):
    """Monthly MRR movements per customer on a gap-free grid opening at the prior close."""
    return _wh(spark, data_dir).mrr_movements_prior_close


def first_paid(spark, data_dir):
    """Each customer's first payment, the cohort anchor."""
    return _wh(spark, data_dir).first_paid


def enrich_invoice_lines(spark, data_dir):
    """Invoice lines with header, plan and proration attributes."""
    return _wh(spark, data_dir).enrich_invoice_lines


# ------------------------------------------------------------------ marts
def dim_date(spark, data_dir):
    """Date dimension."""
    return _wh(spark, data_dir).dim_date


def dim_customer(spark, data_dir):
    """Customer dimension with first-payment dates."""
    return _wh(spark, data_dir).dim_customer


def dim_plan(spark, data_dir):
    """Plan dimension."""
    return _wh(spark, data_dir).dim_plan


def dim_subscription(spark, data_dir):
    """Subscription dimension."""
    return _wh(spark, data_dir).dim_subscription


def fct_mrr_daily(spark, data_dir):
    """Daily MRR fact, stored as a table partitioned by month."""
    return build_mrr_daily_fact(spark, data_dir)


def fct_subscription_events(spark, data_dir):
    """Lifecycle event fact."""
    return _wh(spark, data_dir).fct_subscription_events


def fct_invoice_lines(spark, data_dir):
    """Invoice line fact."""
    return _wh(spark, data_dir).fct_invoice_lines


# ------------------------------------------------------------------ billing
def normalize_contract_value(spark, data_dir):
    """Monthly contract value of every subscription from its current plan."""
    wh = _wh(spark, data_dir)
    return billing.normalize_contract_value(wh.stg_subscriptions, wh.stg_plans)


def billing_periods(spark, data_dir):
    """Billing terms of each subscription, restarted by reactivations."""
    return _wh(spark, data_dir).billing_periods


def upgrade_options(spark, data_dir):
    """Dearer plans with the same period length for every subscription."""
    wh = _wh(spark, data_dir)
    return billing.upgrade_options(wh.stg_subscriptions, wh.stg_plans)


def schedule_plan_changes(spark, data_dir):
    """Plan changes labelled upgrade, downgrade or lateral, with the day each applies."""
    return _wh(spark, data_dir).plan_changes


def proration_lines(spark, data_dir):
    """Credit and charge lines for immediate upgrades."""
    wh = _wh(spark, data_dir)
    return billing.proration_lines(wh.plan_changes, wh.stg_plans, wh.billing_periods)


def recurring_charge_lines(spark, data_dir):
    """One full-price recurring line per billing term."""
    wh = _wh(spark, data_dir)
    return billing.recurring_charge_lines(wh.billing_periods, wh.plan_segments, wh.stg_plans)


def invoice_totals(spark, data_dir):
    """Invoice totals and periods rebuilt from the lines."""
    return billing.invoice_totals(_wh(spark, data_dir).stg_invoice_lines)


def current_state(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Status, plan, start and cancel time replayed from the event log as of a day."""
    return billing.current_state(_wh(spark, data_dir).delivered_events, as_of)


# ------------------------------------------------------------------ metrics
def mrr_trend(spark, data_dir):
    """Daily total MRR, active subscriptions and paying customers, zero-filled."""
    wh = _wh(spark, data_dir)
    return metrics.mrr_trend(wh.customer_runs, wh.dim_date)


def mrr_as_of(spark, data_dir, day=DEFAULT_AS_OF):
    """MRR on one day by customer segment and country."""
    wh = _wh(spark, data_dir)
    return metrics.mrr_as_of(wh.fct_mrr_runs, wh.dim_customer, day)


def active_days(spark, data_dir, start=PERIOD_START, end=PERIOD_END):
    """Days per subscription and status within a period, 2025 unless given."""
    return metrics.active_days(_wh(spark, data_dir).fct_mrr_runs, start, end)


def approx_paying_customers_daily(spark, data_dir):
    """Paying customers and total MRR per day."""
    wh = _wh(spark, data_dir)
    return metrics.approx_paying_customers_daily(wh.customer_runs, wh.dim_date)


def mrr_bridge(spark, data_dir):
    """Monthly MRR bridge on observed days."""
    return metrics.mrr_bridge(_wh(spark, data_dir).mrr_movements)


def mrr_bridge_prior_close(spark, data_dir):
    """Monthly MRR bridge on the prior-close basis (the flagship report)."""
    return metrics.mrr_bridge(_wh(spark, data_dir).mrr_movements_prior_close)


def net_revenue_retention(spark, data_dir):
    """Monthly net revenue retention."""
    return metrics.net_revenue_retention(_wh(spark, data_dir).mrr_movements)


def churn_rates(spark, data_dir):
    """Monthly logo and revenue churn rates."""
    return metrics.churn_rates(_wh(spark, data_dir).mrr_movements)


def monthly_saas_kpis(spark, data_dir):
    """One dashboard row per month: bridge, NRR, churn and paying customers."""
    return metrics.monthly_saas_kpis(_wh(spark, data_dir).mrr_movements)


def mrr_by_segment_monthly(spark, data_dir):
    """Closing MRR and paying customers per month and segment."""
    wh = _wh(spark, data_dir)
    return metrics.mrr_by_segment_monthly(wh.closing_mrr, wh.dim_customer)


def _last_day(wh: Warehouse):
    return wh.last_fact_day or wh.as_of


def cohort_logo_retention(spark, data_dir, anchor="first_paid"):
    """Share of each cohort still paying by age in months; cohorts by first payment, or by ``signup``."""
    wh = _wh(spark, data_dir)
    return metrics.cohort_logo_retention(wh.closing_mrr, wh.first_paid, _last_day(wh), anchor, wh.stg_customers)


def cohort_revenue_retention(spark, data_dir, anchor="first_paid"):
    """Each cohort's closing MRR relative to its first month; cohorts by first payment, or by ``signup``."""
    wh = _wh(spark, data_dir)
    return metrics.cohort_revenue_retention(wh.closing_mrr, wh.first_paid, _last_day(wh), anchor, wh.stg_customers)


def plan_mix(spark, data_dir):
    """Closing MRR and share per month and plan."""
    wh = _wh(spark, data_dir)
    return metrics.plan_mix(revenue.closing_rows_from_runs(wh.stored_fact_runs, _last_day(wh), by=("plan_id",)),
                            wh.stg_plans)


def proration_impact(spark, data_dir):
    """Invoiced amounts by kind of line and issue month."""
    return metrics.proration_impact(_wh(spark, data_dir).enrich_invoice_lines)


def billing_gaps(spark, data_dir):
    """Runs of active days no recurring line covers."""
    wh = _wh(spark, data_dir)
    return metrics.billing_gaps(wh.fct_mrr_runs, wh.raw["raw_invoice_lines"], wh.coverage_periods)


def payment_timing(spark, data_dir):
    """Paid and uncollectible amounts and mean days to payment by issue month."""
    return metrics.payment_timing(_wh(spark, data_dir).stg_invoices)


def payment_delay_quantiles(spark, data_dir):
    """Approximate payment-delay quantiles by issue month."""
    return metrics.payment_delay_quantiles(_wh(spark, data_dir).stg_invoices)


def plan_change_flows(spark, data_dir):
    """Plan changes and their MRR effect by month and plan pair."""
    wh = _wh(spark, data_dir)
    return metrics.plan_change_flows(wh.stg_events, wh.stg_plans)


def customer_revenue_snapshot(spark, data_dir, day=DEFAULT_AS_OF):
    """Per customer: MRR on one day, first payment and invoice totals."""
    wh = _wh(spark, data_dir)
    return metrics.customer_revenue_snapshot(wh.dim_customer, revenue.customer_mrr_on(wh.fct_mrr_runs, day),
                                             wh.stg_invoices)


def quick_ratio_monthly(spark, data_dir):
    """Monthly SaaS quick ratio on the prior-close bridge."""
    return metrics.quick_ratio_monthly(metrics.mrr_bridge(_wh(spark, data_dir).mrr_movements_prior_close))


def dunning_recovery(spark, data_dir):
    """Payment failures per month and how they recovered."""
    return metrics.dunning_recovery(_wh(spark, data_dir).stg_events)


def arr_by_frequency(spark, data_dir):
    """Closing MRR and ARR per month and billing frequency."""
    wh = _wh(spark, data_dir)
    return metrics.arr_by_frequency(revenue.closing_rows_from_runs(wh.stored_fact_runs, _last_day(wh), by=("plan_id",)),
                                    wh.stg_plans)


def revenue_leakage(spark, data_dir):
    """Billing gaps valued at the MRR of their days."""
    wh = _wh(spark, data_dir, checkpoint_runs=True)
    gaps = metrics.billing_gaps(wh.fct_mrr_runs, wh.raw["raw_invoice_lines"], wh.coverage_periods)
    return metrics.revenue_leakage(gaps, wh.fct_mrr_runs)


def mrr_bridge_by_segment(spark, data_dir):
    """Prior-close MRR bridge per month, segment and country."""
    wh = _wh(spark, data_dir)
    return metrics.mrr_bridge_by_segment(wh.mrr_movements_prior_close, wh.dim_customer)


def subscription_lifetime(spark, data_dir):
    """Days per status and invoice totals over each subscription's life."""
    wh = _wh(spark, data_dir)
    return metrics.subscription_lifetime(wh.fct_mrr_runs, wh.coverage_periods, wh.stg_invoices)


# ------------------------------------------------------------------ checks and audits
def check_not_null(spark, data_dir):
    """Subscriptions without a start time."""
    return quality.check_not_null(_raw(spark, data_dir, "raw_subscriptions"), "start_at")


def check_unique(spark, data_dir):
    """Customer ids held by more than one raw row."""
    return quality.check_unique(_raw(spark, data_dir, "raw_customers"), "customer_id")


def check_unique_combination(spark, data_dir):
    """Repeated (invoice, line type) combinations among raw lines."""
    return quality.check_unique_combination(_raw(spark, data_dir, "raw_invoice_lines"), ["invoice_id", "line_type"])


def check_accepted_values(spark, data_dir):
    """Event types outside the accepted list."""
    return quality.check_accepted_values(_raw(spark, data_dir, "raw_subscription_events"), "event_type",
                                         quality.ACCEPTED_EVENT_TYPES)


def check_relationship(spark, data_dir):
    """Events naming an unknown subscription."""
    return quality.check_relationship(_raw(spark, data_dir, "raw_subscription_events"), "subscription_id",
                                      _raw(spark, data_dir, "raw_subscriptions"), "subscription_id")


def check_expression(spark, data_dir):
    """Paid invoices paid before they were issued."""
    return quality.check_expression(_raw(spark, data_dir, "raw_invoices"), "paid_at >= issued_at", "status = 'paid'")


def quality_report(spark, data_dir):
    """One pass/warn/error row per raw-data rule."""
    return quality.raw_data_report({t: _raw(spark, data_dir, t) for t in RAW_TABLES if t != "raw_plans"})


def audit_invoice_totals(spark, data_dir, tol=0.01):
    """Invoices whose total disagrees with their lines by more than a tolerance."""
    wh = _wh(spark, data_dir)
    return quality.audit_invoice_totals(wh.stg_invoices, wh.stg_invoice_lines, tol)


def audit_negative_mrr(spark, data_dir):
    """Fact rows with negative MRR (always empty)."""
    return quality.audit_negative_mrr(_wh(spark, data_dir).fct_mrr_daily)


def audit_plan_change_ids(spark, data_dir):
    """Plan changes missing a plan id."""
    return quality.audit_plan_change_ids(_wh(spark, data_dir).stg_events)


def audit_mrr_price(spark, data_dir):
    """Active days whose MRR is not price / months."""
    wh = _wh(spark, data_dir)
    return quality.audit_mrr_price(wh.fct_mrr_runs, wh.stg_plans)


def audit_cancel_stops_mrr(spark, data_dir):
    """Positive MRR on or after the cancel date."""
    wh = _wh(spark, data_dir)
    return quality.audit_cancel_stops_mrr(wh.fct_mrr_runs, wh.stg_subscriptions)


def audit_proration_pairs(spark, data_dir):
    """Upgrades with missing or mis-signed proration lines."""
    wh = _wh(spark, data_dir)
    return quality.audit_proration_pairs(wh.plan_changes, wh.stg_invoice_lines)


def audit_downgrade_timing(spark, data_dir):
    """Days before a downgrade applies that are not at the old plan's MRR."""
    wh = _wh(spark, data_dir)
    return quality.audit_downgrade_timing(wh.fct_mrr_runs, wh.plan_changes, wh.stg_plans)


def audit_pause_mrr(spark, data_dir):
    """MRR during pauses, and active days without MRR before them."""
    wh = _wh(spark, data_dir, checkpoint_runs=True)
    return quality.audit_pause_mrr(wh.fct_mrr_runs, wh.delivered_events)


def audit_reactivation_mrr(spark, data_dir):
    """MRR while canceled, and active days without MRR around it."""
    wh = _wh(spark, data_dir, checkpoint_runs=True)
    return quality.audit_reactivation_mrr(wh.fct_mrr_runs, wh.delivered_events)


def audit_delinquent_mrr(spark, data_dir):
    """MRR between a failed payment and its recovery."""
    wh = _wh(spark, data_dir)
    return quality.audit_delinquent_mrr(wh.fct_mrr_runs, wh.delivered_events)


# ------------------------------------------------------------------ stored outputs
def ingest_raw_tables(spark, data_dir):
    """Load the raw files into a raw namespace, replacing the tables."""
    prepare_session(spark)
    return build.ingest_raw_tables(spark, data_dir, new_output_dir(spark, "ingest"))


def export_raw_csv(spark, data_dir):
    """Write the raw tables as CSV and read them back."""
    prepare_session(spark)
    raw = {t: read_raw(spark, data_dir, t) for t in RAW_TABLES}
    return build.export_raw_csv(spark, raw, new_output_dir(spark, "export"))


def build_mrr_daily_fact(spark, data_dir):
    """Store the daily MRR fact partitioned by month."""
    wh = _wh(spark, data_dir, checkpoint_runs=True)
    return build.build_mrr_daily_fact(wh, new_output_dir(spark, "fact"))


def build_star_schema(spark, data_dir):
    """Store the four dimensions and three facts."""
    wh = _wh(spark, data_dir, checkpoint_runs=True)
    return build.build_star_schema(wh, new_output_dir(spark, "star"))


def build_warehouse(spark, data_dir):
    """Build and publish all 25 warehouse models."""
    wh = _wh(spark, data_dir, checkpoint_runs=True)
    return build.build_warehouse(wh, new_output_dir(spark, "warehouse"))


def release_marts(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Build and test new versions of the marts; readers get those that pass."""
    wh = _wh(spark, data_dir, as_of=as_of, checkpoint_runs=True)
    return release.release_marts(wh, new_output_dir(spark, "release"))


def run_warehouse_tests(spark, data_dir):
    """Run every declared data test and audit."""
    return build.run_warehouse_tests(_wh(spark, data_dir, checkpoint_runs=True), new_output_dir(spark, "warehouse-tests"))


def merge_late_events(spark, data_dir):
    """Store the fact from events that occurred before December, then merge the rest."""
    prepare_session(spark)
    raw = {t: read_raw(spark, data_dir, t) for t in ("raw_subscriptions", "raw_plans", "raw_subscription_events")}
    events = raw["raw_subscription_events"]
    early = F.col("occurred_at") < F.lit(LATE_CUTOFF).cast("timestamp")
    first = dict(raw, raw_subscription_events=events.where(early))
    late = events.where(~F.coalesce(early, F.lit(False)))
    out = new_output_dir(spark, "merge")
    wh_first = Warehouse(spark, first, DEFAULT_AS_OF)
    fact_path = os.path.join(out, "fct_mrr_daily")
    build.store_fact(wh_first.fact_by_month, fact_path)
    return build.merge_late_events(spark, fact_path, first, late, DEFAULT_AS_OF, wh_first.spine_bounds)


def quarantine_raw_events(spark, data_dir):
    """Split raw events into clean and quarantined rows."""
    prepare_session(spark)
    shared = new_output_dir(spark, "quarantine")
    return build.quarantine_raw_events(_raw(spark, data_dir, "raw_subscription_events"),
                                       _raw(spark, data_dir, "raw_subscriptions"), shared)


def _event_source(data_dir: str) -> str:
    # A glob, so the file source treats the table's file as one arrived file.
    return os.path.join(data_dir, "raw_subscription_events.parquet*")


def stream_event_ingest(spark, data_dir):
    """Ingest the event feed as a stream, each event once."""
    prepare_session(spark)
    out = new_output_dir(spark, "event-stream")
    return streaming.stream_event_ingest(spark, _event_source(data_dir), os.path.join(out, "events"),
                                         os.path.join(out, "_progress"))


def stream_current_state(spark, data_dir):
    """Keep current status and plan per subscription from the event stream."""
    prepare_session(spark)
    out = new_output_dir(spark, "state-stream")
    return streaming.stream_current_state(spark, _event_source(data_dir), os.path.join(out, "state"),
                                          os.path.join(out, "_progress"), DEFAULT_AS_OF)


# ------------------------------------------------------------------ reports across billing, plans and history
EXTRACT_DAYS = (dt.date(2025, 3, 31), dt.date(2025, 6, 30), dt.date(2025, 9, 30), dt.date(2025, 12, 31))


def net_dollar_retention_by_cohort(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Twelve-month net dollar retention of each first-payment cohort."""
    wh = _wh(spark, data_dir, as_of=as_of)
    closing = revenue.closing_rows_from_runs(wh.fct_mrr_runs, dt.date(9999, 12, 31))
    return metrics.net_dollar_retention_by_cohort(closing, wh.first_paid, as_of)


def plan_change_funnel(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Per first plan, the share of subscriptions that upgrade, downgrade or cancel in their first three terms."""
    wh = _wh(spark, data_dir, as_of=as_of)
    return metrics.plan_change_funnel(wh.coverage_periods, wh.plan_segments, wh.stg_plans, wh.plan_changes, wh.stg_events, as_of)


def reconcile_billing(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Missing, unexpected and wrong charges per subscription."""
    wh = _wh(spark, data_dir, as_of=as_of)
    dated = wh.plan_changes.join(wh.stg_events.select("event_id", "effective_date"), "event_id").withColumn(
        "applies_date", F.coalesce("effective_date", "applies_date")).drop("effective_date")
    return accounting.reconcile_billing(
        billing.recurring_charge_lines(wh.billing_periods, wh.plan_segments, wh.stg_plans),
        billing.proration_lines(dated, wh.stg_plans, wh.billing_periods), wh.status_runs, wh.stg_invoice_lines)


def revenue_recognition(spark, data_dir):
    """Store what each paid line earns per month; billed, recognised and deferred revenue per month."""
    wh = _wh(spark, data_dir)
    paid = accounting.paid_lines(wh.stg_invoice_lines, wh.stg_invoices)
    schedule = store(accounting.recognition_schedule(paid), new_output_dir(spark, "recognition-schedule"))
    return accounting.revenue_by_month(paid, schedule)


def snapshot_subscriptions(spark, data_dir, days=EXTRACT_DAYS):
    """A stored type-2 history of subscriptions from one state extract per quarter."""
    events, path = _wh(spark, data_dir).delivered_events, new_output_dir(spark, "subscription-history")
    for day in days:
        build.take_extract(spark, path, billing.current_state(events, day), day)
    return build.read_history(spark, path)


def audit_snapshot_state(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Subscriptions whose snapshot disagrees with their own events."""
    wh = _wh(spark, data_dir)
    return quality.audit_snapshot_state(wh.stg_subscriptions, billing.current_state(wh.delivered_events, as_of))


def receivables_aging(spark, data_dir, as_of=DEFAULT_AS_OF):
    """What each customer owed at every month's end, by age of the unpaid invoices."""
    return accounting.receivables_aging(_wh(spark, data_dir).stg_invoices, as_of)


def subscription_survival(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Survival curves of subscriptions by first plan."""
    wh = _wh(spark, data_dir, as_of=as_of)
    return outlook.subscription_survival(wh.coverage_periods, wh.plan_segments, wh.delivered_events, as_of)


def committed_mrr_outlook(spark, data_dir, as_of=DEFAULT_AS_OF):
    """MRR of the next twelve months from scheduled plan changes, cancellations and ending terms."""
    wh = _wh(spark, data_dir, as_of=as_of)
    return outlook.committed_mrr_outlook(wh.fct_mrr_runs, wh.coverage_periods, wh.plan_segments, wh.stg_plans, as_of)


def close_months(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Close the MRR books of all months that are over and report how later entries restate them."""
    wh = _wh(spark, data_dir)
    events, plans = wh.delivered_events, wh.stg_plans
    closed = closing.close_books(spark, new_output_dir(spark, "closed-books"), events, plans, as_of)
    return closing.restatements(closed, events, plans, as_of)


def publish_catalog(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Publish all models in the catalogue and list their columns as a later session finds them."""
    catalog.publish_catalog(_wh(spark, data_dir, as_of=as_of, checkpoint_runs=True), new_output_dir(spark, "catalog"))
    return catalog.describe_catalog(spark.newSession())
