"""The data tests that the warehouse's tables must pass, declared per column.

``!`` after a column means it is never null, ``*`` that no value repeats.
"""

from __future__ import annotations

NEVER_NULL_AND_UNIQUE = {
    "raw_customers": "customer_id!*",
    "raw_plans": "plan_id!*",
    "raw_subscriptions": "subscription_id!* customer_id!",
    "raw_subscription_events": "event_id!* subscription_id!",
    "raw_invoices": "invoice_id!*",
    "raw_invoice_lines": "invoice_line_id!* invoice_id!",
    "stage_customers": "customer_id!*",
    "stage_plans": "plan_id!* price_per_period!",
    "stage_subscriptions": "subscription_id!* customer_id! plan_id!",
    "stage_events": "event_id!* subscription_id!",
    "stage_invoices": "invoice_id!* customer_id!",
    "stage_invoice_lines": "invoice_line_id!* invoice_id!",
    "date_spine": "date_day!*",
    "coverage_periods": "subscription_id!* customer_id! active_from_date! active_to_date!",
    "status_segments": "subscription_id! status! status_start_date!",
    "status_daily": "date_day! subscription_id! customer_id! daily_status! is_active_day! is_billable_day!",
    "plan_segments": "subscription_id! customer_id! plan_id! plan_start_date! change_type!",
    "plan_daily": "date_day! subscription_id! customer_id! plan_id!",
    "contract_mrr_daily": "date_day! subscription_id! customer_id! plan_id! daily_status! is_active_day! mrr!",
    "enrich_invoice_lines": "invoice_line_id!* invoice_id! customer_id! is_paid_invoice! is_uncollectible! line_type! amount! "
                            "net_amount! is_recurring! is_proration! is_proration_credit! is_proration_charge! is_adjustment! is_credit!",
    "first_paid": "customer_id!* first_paid_at! first_paid_date! first_paid_month!",
    "customer_mrr_daily": "date_day! customer_id! customer_mrr! subscription_count! has_positive_mrr!",
    "customer_mrr_monthly": "customer_id! month! mrr_start! mrr_end!",
    "mrr_movements": "customer_id! month! mrr_start! mrr_end! mrr_delta! movement_type!",
    "dim_date": "date_day!* year! month! day_of_month! month_start_date! month_end_date! year_month_int! month_key!",
    "dim_customer": "customer_id!*",
    "dim_plan": "plan_id!*",
    "dim_subscription": "subscription_id!* customer_id! start_date!",
    "fct_mrr_daily": "date_day! subscription_id! customer_id! plan_id! daily_status! mrr!",
    "fct_subscription_events": "event_id!* occurred_at! subscription_id! customer_id! event_type!",
    "fct_invoice_lines": "invoice_line_id!* invoice_id! subscription_id! customer_id! line_type! amount!",
}

UNIQUE_COMBINATIONS = {
    "status_segments": ["subscription_id", "status_start_date"],
    "status_daily": ["subscription_id", "date_day"],
    "plan_segments": ["subscription_id", "plan_start_date"],
    "plan_daily": ["subscription_id", "date_day"],
    "contract_mrr_daily": ["subscription_id", "date_day"],
    "customer_mrr_daily": ["customer_id", "date_day"],
    "customer_mrr_monthly": ["customer_id", "month"],
    "mrr_movements": ["customer_id", "month"],
    "fct_mrr_daily": ["subscription_id", "date_day"],
}

DAY_STATUS = ["active", "paused", "canceled", "delinquent"]
FREQUENCY = ["monthly", "annual", "other"]
INVOICE_STATUS = ["paid", "uncollectible"]
LINE_TYPE = ["recurring_charge", "proration_credit", "proration_charge", "adjustment"]
EVENT_TYPE = ["created", "canceled", "paused", "resumed", "plan_changed", "payment_failed", "payment_recovered", "reactivated"]

ACCEPTED_VALUES = [
    ("stage_customers", "customer_segment", ["SMB", "Mid-Market", "Enterprise"]),
    ("stage_customers", "country", ["DE", "NL", "FR"]),
    ("stage_plans", "billing_frequency", FREQUENCY),
    ("stage_subscriptions", "status", ["active", "canceled", "paused"]),
    ("stage_events", "event_type", EVENT_TYPE),
    ("stage_invoices", "invoice_status", INVOICE_STATUS),
    ("stage_invoice_lines", "line_type", LINE_TYPE),
    ("status_segments", "status", DAY_STATUS),
    ("status_daily", "daily_status", DAY_STATUS),
    ("plan_segments", "change_type", ["created", "plan_changed"]),
    ("contract_mrr_daily", "daily_status", DAY_STATUS),
    ("enrich_invoice_lines", "invoice_status", INVOICE_STATUS),
    ("enrich_invoice_lines", "line_type", LINE_TYPE),
    ("mrr_movements", "movement_type", ["new", "churn", "expansion", "contraction", "retained", "no_mrr"]),
    ("dim_plan", "billing_frequency", FREQUENCY),
    ("dim_subscription", "current_status", DAY_STATUS),
    ("fct_mrr_daily", "daily_status", DAY_STATUS),
    ("fct_subscription_events", "event_type", [*EVENT_TYPE, "renewed"]),
    ("fct_invoice_lines", "line_type", LINE_TYPE),
]

# table, column, parent table, parent column
RELATIONSHIPS = [
    ("stage_subscriptions", "customer_id", "stage_customers", "customer_id"),
    ("stage_subscriptions", "plan_id", "stage_plans", "plan_id"),
    ("stage_events", "subscription_id", "stage_subscriptions", "subscription_id"),
    ("stage_invoices", "subscription_id", "stage_subscriptions", "subscription_id"),
    ("stage_invoices", "customer_id", "stage_customers", "customer_id"),
    ("stage_invoice_lines", "invoice_id", "stage_invoices", "invoice_id"),
    ("dim_subscription", "customer_id", "dim_customer", "customer_id"),
    ("dim_subscription", "current_plan_id", "dim_plan", "plan_id"),
    ("fct_mrr_daily", "date_day", "dim_date", "date_day"),
    ("fct_mrr_daily", "subscription_id", "dim_subscription", "subscription_id"),
    ("fct_mrr_daily", "plan_id", "dim_plan", "plan_id"),
    ("fct_subscription_events", "subscription_id", "dim_subscription", "subscription_id"),
    ("fct_invoice_lines", "plan_id", "dim_plan", "plan_id"),
]

# table, name, rows in scope, what must hold, severity
EXPRESSIONS = [
    ("contract_mrr_daily", "mrr_not_negative", "true", "mrr >= 0", "error"),
    ("customer_mrr_daily", "customer_mrr_not_negative", "true", "customer_mrr >= 0", "error"),
    ("customer_mrr_monthly", "mrr_start_not_negative", "true", "mrr_start >= 0", "error"),
    ("customer_mrr_monthly", "mrr_end_not_negative", "true", "mrr_end >= 0", "error"),
    ("mrr_movements", "mrr_start_not_negative", "true", "mrr_start >= 0", "error"),
    ("mrr_movements", "mrr_end_not_negative", "true", "mrr_end >= 0", "error"),
    ("fct_mrr_daily", "mrr_not_negative", "true", "mrr >= 0", "error"),
    ("fct_invoice_lines", "credits_not_positive", "line_type = 'proration_credit'", "amount <= 0", "warn"),
    ("fct_invoice_lines", "charges_not_negative", "line_type = 'proration_charge'", "amount >= 0", "warn"),
]
