"""Declared schemas of the six raw billing tables.

Types are declared, never inferred: an all-null column (such as the pause end
time) would otherwise be inferred as text.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_customers": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("is_test_account", T.BooleanType()),
    ]),
    "raw_plans": T.StructType([
        T.StructField("plan_id", T.StringType()),
        T.StructField("plan_name", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("billing_period_months", T.IntegerType()),
        T.StructField("price_per_period", MONEY),
        T.StructField("mrr_equivalent", MONEY),
        T.StructField("is_active", T.BooleanType()),
    ]),
    "raw_subscriptions": T.StructType([
        T.StructField("subscription_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("plan_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_at", T.TimestampType()),
        T.StructField("canceled_at", T.TimestampType()),
        T.StructField("pause_start_at", T.TimestampType()),
        T.StructField("pause_end_at", T.TimestampType()),
        T.StructField("current_period_start", T.DateType()),
        T.StructField("current_period_end", T.DateType()),
        T.StructField("auto_renew", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "raw_subscription_events": T.StructType([
        T.StructField("event_id", T.StringType()),
        T.StructField("occurred_at", T.TimestampType()),
        T.StructField("effective_date", T.DateType()),
        T.StructField("subscription_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("old_plan_id", T.StringType()),
        T.StructField("new_plan_id", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]),
    "raw_invoices": T.StructType([
        T.StructField("invoice_id", T.StringType()),
        T.StructField("issued_at", T.TimestampType()),
        T.StructField("paid_at", T.TimestampType()),
        T.StructField("subscription_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("invoice_period_start", T.DateType()),
        T.StructField("invoice_period_end", T.DateType()),
        T.StructField("total_amount", MONEY),
    ]),
    "raw_invoice_lines": T.StructType([
        T.StructField("invoice_line_id", T.StringType()),
        T.StructField("invoice_id", T.StringType()),
        T.StructField("subscription_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("plan_id", T.StringType()),
        T.StructField("line_type", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("service_period_start", T.DateType()),
        T.StructField("service_period_end", T.DateType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("description", T.StringType()),
    ]),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Key columns: rows equal in these are exact copies or the key is unique.
RAW_KEYS = {
    "raw_customers": "customer_id",
    "raw_plans": "plan_id",
    "raw_subscriptions": "subscription_id",
    "raw_subscription_events": "event_id",
    "raw_invoices": "invoice_id",
    "raw_invoice_lines": "invoice_line_id",
}
