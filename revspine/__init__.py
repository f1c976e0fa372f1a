"""revspine: recurring-revenue analytics on Spark.

Turns six raw subscription-billing tables (customers, plans, subscriptions,
lifecycle events, invoices, invoice lines) into status and plan history, a daily
MRR fact, monthly MRR movements, a star schema, billing audits and SaaS KPIs.
Every operator is a plain DataFrame function; no data is processed on the Spark driver.
"""

from revspine.plans.warehouse import Warehouse

__all__ = ["Warehouse"]
