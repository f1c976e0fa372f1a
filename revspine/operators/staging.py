"""Staging: typed, renamed raw tables with boolean flags.

Raw columns pass through unchanged and no row is removed, except that a
re-delivered exact copy of a row appears once (rows equal in a table's key
column are exact copies). Only repeated rows are shuffled for that. Timestamps
become UTC wall-clock values without a zone. Flags are false, never null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspine.functions.columns import flag, utc_date, utc_wall_clock
from revspine.functions.copies import drop_copies


def stage_customers(raw: DataFrame) -> DataFrame:
    """Customers with ``created_at`` as a zone-less UTC timestamp; copies once."""
    return drop_copies(raw, "customer_id").select(
        "customer_id", "customer_name", "customer_segment", "country",
        utc_wall_clock("created_at").alias("created_at"), "is_test_account")


def stage_plans(raw: DataFrame) -> DataFrame:
    """The plan catalogue plus ``billing_frequency``: monthly (1), annual (12) or other."""
    m = F.col("billing_period_months")
    return raw.select(
        "plan_id", "plan_name", "currency", "billing_period_months", "price_per_period",
        "mrr_equivalent", "is_active",
        F.when(m == 1, "monthly").when(m == 12, "annual").otherwise("other").alias("billing_frequency"))


def stage_subscriptions(raw: DataFrame) -> DataFrame:
    """The subscription snapshot with renamed, typed times and cancel/recurring flags."""
    status = F.col("status")
    return raw.select(
        "subscription_id", "customer_id", "plan_id", "status",
        utc_wall_clock("start_at").alias("started_at"),
        utc_wall_clock("canceled_at").alias("canceled_at"),
        utc_wall_clock("pause_start_at").alias("paused_at"),
        utc_wall_clock("pause_end_at").alias("resumed_at"),
        "current_period_start", "current_period_end", "auto_renew",
        utc_wall_clock("created_at").alias("created_at"),
        flag(status == "canceled").alias("is_canceled"),
        flag((status == "active") & F.col("auto_renew")).alias("is_active_recurring"))


def stage_events(raw: DataFrame) -> DataFrame:
    """Lifecycle events, copies once, with plan-change, churn and activation flags.

    Event types are compared exactly: ``'Canceled'`` or ``'paused '`` match nothing.
    """
    t = F.col("event_type")
    return drop_copies(raw, "event_id").select(
        "event_id", utc_wall_clock("occurred_at").alias("occurred_at"), "effective_date",
        "subscription_id", "customer_id", "event_type", "old_plan_id", "new_plan_id", "reason",
        flag((t == "plan_changed") & F.col("new_plan_id").isNotNull()).alias("is_plan_change"),
        flag(t.isin("canceled", "churned")).alias("is_churn_event"),
        flag(t == "created").alias("is_activation_event"))


def stage_invoices(raw: DataFrame) -> DataFrame:
    """Invoice headers with payment flags and calendar days from issue to payment."""
    s = F.col("status")
    return raw.select(
        "invoice_id",
        utc_wall_clock("issued_at").alias("issued_at"),
        utc_wall_clock("paid_at").alias("paid_at"),
        "subscription_id", "customer_id", s.alias("invoice_status"), "currency",
        "invoice_period_start", "invoice_period_end", "total_amount",
        flag(s == "paid").alias("is_paid"),
        flag(s == "uncollectible").alias("is_uncollectible"),
        F.datediff(utc_date("paid_at"), utc_date("issued_at")).alias("days_to_payment"))


def stage_invoice_lines(raw: DataFrame) -> DataFrame:
    """Invoice lines, copies once, with recurring, proration, adjustment and credit flags."""
    t = F.col("line_type")
    return drop_copies(raw, "invoice_line_id").select(
        "invoice_line_id", "invoice_id", "subscription_id", "customer_id", "plan_id", "line_type",
        "amount", "service_period_start", "service_period_end", "quantity", "description",
        flag(t == "recurring_charge").alias("is_recurring"),
        flag(t.isin("proration_credit", "proration_charge")).alias("is_proration"),
        flag(t == "adjustment").alias("is_adjustment"),
        flag(F.col("amount") < 0).alias("is_credit"))
