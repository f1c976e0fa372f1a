"""Star schema: four dimensions and three facts, projected from the models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dim_date(spine: DataFrame) -> DataFrame:
    """Date dimension: calendar parts, month bounds, ``year_month_int`` and ``month_key``."""
    d = F.col("date_day")
    return spine.select(
        "date_day", F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day_of_month"),
        F.trunc(d, "month").alias("month_start_date"), F.last_day(d).alias("month_end_date"),
        (F.year(d) * 100 + F.month(d)).alias("year_month_int"),
        F.date_format(d, "yyyy-MM").alias("month_key"))


def dim_customer(customers: DataFrame, first_paid: DataFrame) -> DataFrame:
    """Staged customers with their first-payment date and month (null if never paid)."""
    return customers.join(first_paid.select("customer_id", "first_paid_date", "first_paid_month"),
                          "customer_id", "left").select(
        "customer_id", "customer_name", "customer_segment", "country", "created_at", "is_test_account",
        "first_paid_date", "first_paid_month")


def dim_plan(plans: DataFrame) -> DataFrame:
    """The staged catalogue, inactive, free and negative-price plans included."""
    return plans.select("plan_id", "plan_name", "currency", "billing_period_months", "price_per_period",
                        "mrr_equivalent", "is_active", "billing_frequency")


def dim_subscription(periods: DataFrame) -> DataFrame:
    """Subscription dimension from the coverage periods."""
    return periods.select(
        "subscription_id", "customer_id", "start_date", "cancel_date", "auto_renew",
        F.col("plan_id").alias("current_plan_id"), "current_period_start", "current_period_end",
        F.col("status").alias("current_status"))


def fct_mrr_daily(mrr: DataFrame) -> DataFrame:
    """Daily MRR fact: one row per subscription and covered day."""
    return mrr.select("date_day", "subscription_id", "customer_id", "plan_id", "daily_status", "mrr")


def fct_subscription_events(events: DataFrame) -> DataFrame:
    """Lifecycle event fact: the nine typed event columns without staging flags."""
    return events.select("event_id", "occurred_at", "effective_date", "subscription_id", "customer_id",
                         "event_type", "old_plan_id", "new_plan_id", "reason")


def fct_invoice_lines(enriched: DataFrame) -> DataFrame:
    """Invoice line fact with header timing and status."""
    return enriched.select(
        "invoice_line_id", "invoice_id", "subscription_id", "customer_id", "plan_id", "issued_at", "paid_at",
        "invoice_status", "line_type", "amount", "service_period_start", "service_period_end",
        "is_paid_invoice", "is_proration")
