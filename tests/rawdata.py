"""Build small raw billing tables in memory for scenario tests.

Every row built here is made up for the tests; unspecified columns get
plain defaults.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from revspine.schemas import RAW_SCHEMAS

UTC = dt.timezone.utc

# Four catalogue plans: two monthly, two annual (made up for the tests).
PLANS = [
    dict(plan_id="BM", plan_name="Basic Monthly", currency="EUR", billing_period_months=1,
         price_per_period=Decimal("30.00"), mrr_equivalent=Decimal("30.00"), is_active=True),
    dict(plan_id="PM", plan_name="Pro Monthly", currency="EUR", billing_period_months=1,
         price_per_period=Decimal("60.00"), mrr_equivalent=Decimal("60.00"), is_active=True),
    dict(plan_id="BA", plan_name="Basic Annual", currency="EUR", billing_period_months=12,
         price_per_period=Decimal("300.00"), mrr_equivalent=Decimal("25.00"), is_active=True),
    dict(plan_id="PA", plan_name="Pro Annual", currency="EUR", billing_period_months=12,
         price_per_period=Decimal("600.00"), mrr_equivalent=Decimal("50.00"), is_active=True),
    dict(plan_id="NEG", plan_name="Credit", currency="EUR", billing_period_months=1,
         price_per_period=Decimal("-5.00"), mrr_equivalent=Decimal("-5.00"), is_active=False),
]


def ts(s: str | None) -> dt.datetime | None:
    if s is None:
        return None
    if len(s) == 10:
        s += " 00:00:00"
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def d(s: str | None) -> dt.date | None:
    return None if s is None else dt.date.fromisoformat(s)


def sub(sid, start, plan="BM", status="active", cust="C1", canceled=None, cpe=None, cps=None, auto_renew=True):
    return dict(subscription_id=sid, customer_id=cust, plan_id=plan, status=status, start_at=ts(start),
                canceled_at=ts(canceled), pause_start_at=None, pause_end_at=None,
                current_period_start=d(cps or start[:10] if start else cps), current_period_end=d(cpe),
                auto_renew=auto_renew, created_at=ts(start or "2025-01-01"))


def event(eid, sid, etype, occurred, effective="same", cust="C1", old=None, new=None):
    eff = occurred[:10] if effective == "same" and occurred else (None if effective == "same" else effective)
    return dict(event_id=eid, occurred_at=ts(occurred), effective_date=d(eff), subscription_id=sid,
                customer_id=cust, event_type=etype, old_plan_id=old, new_plan_id=new, reason=None)


def customer(cid, segment="SMB", country="DE", created="2024-01-01"):
    return dict(customer_id=cid, customer_name=f"Name {cid}", customer_segment=segment, country=country,
                created_at=ts(created), is_test_account=False)


def invoice(iid, sid, issued, status="paid", paid=None, total="30.00", cust="C1", start=None, end=None):
    return dict(invoice_id=iid, issued_at=ts(issued), paid_at=ts(paid), subscription_id=sid, customer_id=cust,
                status=status, currency="EUR", invoice_period_start=d(start or issued[:10]),
                invoice_period_end=d(end or issued[:10]), total_amount=Decimal(total))


def line(lid, iid, sid, start, end, amount="30.00", ltype="recurring_charge", plan="BM", cust="C1"):
    return dict(invoice_line_id=lid, invoice_id=iid, subscription_id=sid, customer_id=cust, plan_id=plan,
                line_type=ltype, amount=None if amount is None else Decimal(amount),
                service_period_start=d(start), service_period_end=d(end), quantity=1, description="x")


def frames(spark, **tables):
    """Raw DataFrames from lists of row dicts, keyed by raw table name."""
    out = {}
    defaults = {"raw_plans": PLANS, "raw_customers": [customer("C1")], "raw_subscriptions": [],
                "raw_subscription_events": [], "raw_invoices": [], "raw_invoice_lines": []}
    for name, schema in RAW_SCHEMAS.items():
        rows = tables.get(name, defaults[name])
        cols = [f.name for f in schema.fields]
        out[name] = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)
    return out
