"""Billing against accounting: what should have been billed, and when revenue is earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revspine.functions.columns import money, month_start
from revspine.functions.intervals import lookup_containing
from revspine.operators.temporal import _date
from revspine.schemas import MONEY

SUB = "subscription_id"
RECONCILED_TYPES = ("recurring_charge", "proration_credit", "proration_charge")


def reconcile_billing(recurring: DataFrame, proration: DataFrame, status_runs: DataFrame, billed: DataFrame,
                      tol: str = "0.01") -> DataFrame:
    """Every charge that is missing, unexpected or wrong, per subscription, line type and period start.

    Recurring charges are not expected for terms that start on a canceled day.
    Both sides are summed before they meet in one aggregation, so no charge is
    paired with another.
    """
    dated = lookup_containing(
        status_runs.select(SUB, "daily_status", "run_from", "run_to"), recurring.select(SUB, "service_period_start", "amount"),
        SUB, ("run_from", "run_to"), "service_period_start", ["daily_status"])
    expected = dated.where(F.coalesce(F.col("daily_status") != "canceled", F.lit(True))).select(
        SUB, F.lit("recurring_charge").alias("line_type"), "service_period_start", "amount").unionByName(
        proration.select(SUB, "line_type", "service_period_start", "amount"))
    amount = F.coalesce("amount", F.lit(0)).cast(MONEY)
    none = F.lit(None).cast(MONEY)
    sides = expected.select(SUB, "line_type", "service_period_start", amount.alias("e"), none.alias("b")).unionByName(
        billed.where(F.col("line_type").isin(*RECONCILED_TYPES)).select(
            SUB, "line_type", "service_period_start", none.alias("e"), amount.alias("b")))
    sums = sides.groupBy(SUB, "line_type", "service_period_start").agg(F.sum("e").alias("e"), F.sum("b").alias("b"))
    outcome = (F.when(F.col("b").isNull(), "missing").when(F.col("e").isNull(), "unexpected")
                .when(F.abs(F.col("b") - F.col("e")) > F.lit(tol).cast(MONEY), "amount_differs"))
    e, b = [F.coalesce(c, F.lit(0)).cast(MONEY) for c in ("e", "b")]
    return sums.select(SUB, "line_type", "service_period_start", outcome.alias("outcome"), e.alias("expected_amount"),
                       b.alias("billed_amount"), (b - e).cast(MONEY).alias("difference")).where("outcome is not null")


def paid_lines(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Invoice lines with an amount on a paid invoice, with the month it was issued in."""
    return lines.where("amount is not null").select(
        "invoice_line_id", "invoice_id", "amount", "service_period_start", "service_period_end").join(
        invoices.where("is_paid").select("invoice_id", month_start("issued_at").alias("issue_month")), "invoice_id")


def recognition_schedule(paid: DataFrame) -> DataFrame:
    """What each line earns per month: ``invoice_line_id, month, recognized_amount``.

    A line is earned evenly over its service days. Each month takes what is
    earned through its last day, in cents, minus what was earned before, so a
    line's months always add up to its amount. A line without service days is
    earned on its start day.
    """
    first, end = F.col("service_period_start"), F.col("service_period_end")
    days = F.datediff(end, first)
    months = F.sequence(F.trunc(first, "month"), F.trunc(F.greatest(first, F.date_sub(end, 1)), "month"), F.expr("interval 1 month"))
    split = paid.select("invoice_line_id", "amount", first, days.alias("days"), F.explode(months).alias("month"))

    def earned(before):
        served = F.least(F.greatest(F.datediff(before, "service_period_start"), F.lit(0)), F.col("days"))
        return money(F.try_divide(F.col("amount") * served, F.col("days")))

    part = F.when(F.col("days") <= 0, F.col("amount")).otherwise(earned(F.add_months("month", 1)) - earned(F.col("month")))
    return split.select("invoice_line_id", "month", part.cast(MONEY).alias("recognized_amount"))


def revenue_by_month(paid: DataFrame, schedule: DataFrame) -> DataFrame:
    """Billed, recognised and deferred revenue for every month from the first to the last with any."""
    zero = F.lit(0).cast(MONEY)
    sums = paid.select(F.col("issue_month").alias("month"), F.col("amount").alias("billed"), zero.alias("earned")).unionByName(
        schedule.select("month", zero.alias("billed"), F.col("recognized_amount").alias("earned"))).where(
        "month is not null").groupBy("month").agg(F.sum("billed").alias("billed"), F.sum("earned").alias("earned"))
    span = sums.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a is not null")
    calendar = span.select(F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month"))
    billed, earned = [F.coalesce(c, F.lit(0)).cast(MONEY) for c in ("billed", "earned")]
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per month
    return calendar.join(sums, "month", "left").select(
        "month", billed.alias("billed_amount"), earned.alias("recognized_amount")).withColumn(
        "deferred_balance", F.sum(F.col("billed_amount") - F.col("recognized_amount")).over(so_far).cast(MONEY))


# Days from issue at which an unpaid invoice moves on to the next column.
AGE_COLUMNS = {"due_0_30": 0, "due_31_60": 31, "due_61_90": 61, "due_over_90": 91}


def receivables_aging(invoices: DataFrame, as_of) -> DataFrame:
    """What each customer owes at every month's end (``as_of`` in its own month), by days since issue.

    Paid invoices without a payment time count as paid at issue; uncollectible ones
    are written off. An invoice changes its customer's balances only when it is issued,
    grows into the next age or is paid. These changes are summed per customer and month
    before they move, and running totals give the balances, so an invoice that stays
    unpaid for years costs no row per month until the result itself.
    """
    as_of, status = F.lit(_date(as_of)), F.col("invoice_status")
    written_off = (status == "uncollectible") | ((status == "paid") & F.col("paid_at").isNull())
    issued, paid = F.to_date("issued_at"), F.to_date("paid_at")
    reached = [F.least(F.date_add(issued, days), paid) for days in AGE_COLUMNS.values()] + [paid]

    def change(day, column, sign):
        amounts = [(F.col("total_amount") * (sign if c == column else 0)).cast(MONEY).alias(c) for c in AGE_COLUMNS]
        return F.struct(day.alias("day"), F.lit(sign).cast("long").alias("unpaid_invoices"), *amounts)

    changes = [change(day, column, sign) for column, since, until in zip(AGE_COLUMNS, reached, reached[1:])
               for day, sign in ((since, 1), (until, -1))]
    totals = ["unpaid_invoices", *AGE_COLUMNS]
    monthly = invoices.where(~F.coalesce(written_off, F.lit(False))).select("customer_id", F.inline(F.array(*changes))).where(
        F.col("day") <= as_of).groupBy("customer_id", month_start("day").alias("month")).agg(*[F.sum(c).alias(c) for c in totals])
    by_month = Window.partitionBy("customer_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), month_start(as_of))
    balances = monthly.select("customer_id", "month", last.alias("last"), *[F.sum(c).over(so_far).alias(c) for c in totals])
    return balances.where("unpaid_invoices > 0").select(
        F.explode(F.sequence("month", "last", F.expr("interval 1 month"))).alias("month"), "customer_id", "unpaid_invoices",
        *[F.col(c).cast(MONEY).alias(c) for c in AGE_COLUMNS], sum(F.col(c) for c in AGE_COLUMNS).cast(MONEY).alias("total_due"))
