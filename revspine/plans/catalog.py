"""The warehouse as a lasting catalogue that later sessions can find, read and understand."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from revspine.plans.build import DAY_VIEWS, WAREHOUSE_MODELS
from revspine.plans.warehouse import Warehouse
from revspine.sources.sinks import switch_table, write_version

# What the columns of the marts mean; a name means the same in every mart.
DESCRIPTIONS = {
    "amount": "Amount of the invoice line; credits are negative.",
    "auto_renew": "Whether the subscription renews at the end of its current period.",
    "billing_frequency": "monthly, annual or other, by the length of the billing period.",
    "billing_period_months": "Months that one price covers.",
    "cancel_date": "Day on which the subscription was canceled; null while it runs.",
    "country": "Customer's country code.",
    "created_at": "When the customer was created (UTC).",
    "currency": "Currency of the plan's price.",
    "current_period_end": "Last day of the current billing period.",
    "current_period_start": "First day of the current billing period.",
    "current_plan_id": "Plan of the subscription in the latest snapshot.",
    "current_status": "Status of the subscription in the latest snapshot.",
    "customer_id": "Customer who owns the row's subscription or account.",
    "customer_name": "Customer's name.",
    "customer_segment": "Market segment that the customer belongs to.",
    "daily_status": "Status of the subscription on the day; only active days earn MRR.",
    "date_day": "Calendar day.",
    "day_of_month": "Day within the month, from 1.",
    "effective_date": "Day from which the event applies; null if it applies when it occurs.",
    "event_id": "Identifies the lifecycle event.",
    "event_type": "What happened, such as created, paused or plan_changed.",
    "first_paid_date": "Day of the customer's first payment; null if there was none.",
    "first_paid_month": "First day of the month of the first payment: the customer's cohort.",
    "invoice_id": "Invoice that the line belongs to.",
    "invoice_line_id": "Identifies the invoice line.",
    "invoice_status": "Status of the invoice, such as paid, open or uncollectible.",
    "is_active": "Whether the plan is still on sale.",
    "is_paid_invoice": "Whether the line's invoice is paid.",
    "is_proration": "Whether the line settles a plan change within a period.",
    "is_test_account": "Whether the account serves tests and is no real customer.",
    "issued_at": "When the invoice was issued (UTC).",
    "line_type": "Recurring charge, proration credit, proration charge or adjustment.",
    "month": "Month of the year, from 1 to 12.",
    "month_end_date": "Last day of the month.",
    "month_key": "Month as text, such as 2025-06.",
    "month_start_date": "First day of the month.",
    "mrr": "Monthly recurring revenue of the subscription on the day.",
    "mrr_equivalent": "The plan's price per month.",
    "new_plan_id": "Plan after the event, where it sets one.",
    "occurred_at": "When the event happened (UTC).",
    "old_plan_id": "Plan before the event, where it changes one.",
    "paid_at": "When the invoice was paid (UTC); null if it was not.",
    "plan_id": "Plan that the row is about: the one in force, charged or described.",
    "plan_name": "The plan's name.",
    "price_per_period": "Price of one billing period.",
    "reason": "Reason given for the event.",
    "service_period_end": "End of the service that the line charges for.",
    "service_period_start": "First day of the service that the line charges for.",
    "start_date": "Day on which the subscription started.",
    "subscription_id": "Subscription that the row is about.",
    "year": "Calendar year.",
    "year_month_int": "Year and month as a number, such as 202506.",
}

def publish_catalog(wh: Warehouse, out_dir: str) -> None:
    """Publish every model in the catalogue database named for its layer.

    Staging and intermediate models become views over rows stored under ``out_dir``,
    marts become tables with a description of every column. Each model is built from the
    stored rows of those before it, so no table is cleaned or joined twice. Publishing again replaces
    each model once its new rows are stored. How long the entries last is up to the
    session's catalogue: the built-in one ends with the application, a metastore keeps them.
    """
    spark = wh.spark
    for layer, names in WAREHOUSE_MODELS.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{os.path.join(out_dir, layer)}'")
        for name in names:
            path = os.path.join(out_dir, layer, name)
            if layer == "marts":
                # The fact's rows come dealt out by month, so its files can be skipped by their range of days.
                rows = wh.fact_by_month.drop("month", "part") if name == "fct_mrr_daily" else wh.model(name)
                version = write_version(rows, path)
                switch_table(spark, f"{layer}.{name}", version, {c: DESCRIPTIONS[c] for c in rows.columns})
                continue
            source, columns = DAY_VIEWS.get(name, (name, "*"))
            wh.keep(source, path)
            days = "explode(sequence(run_from, run_to)) AS date_day, " if name in DAY_VIEWS else ""
            scope = " WHERE run_from <= run_to" if name in DAY_VIEWS else ""
            spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS SELECT {days}{columns} FROM parquet.`{path}`{scope}")


def describe_catalog(spark: SparkSession) -> DataFrame:
    """``layer, model, kind, column_name, data_type, description`` of every published column."""
    rows = []
    for layer, names in WAREHOUSE_MODELS.items():
        for name in names:
            kind = "view" if spark.catalog.getTable(f"{layer}.{name}").tableType == "VIEW" else "table"
            rows += [(layer, name, kind, f.name, f.dataType.simpleString(), f.metadata.get("comment"))
                     for f in spark.table(f"{layer}.{name}").schema]
    return spark.createDataFrame(
        rows, "layer string, model string, kind string, column_name string, data_type string, description string")
