"""A lazy facade wiring the six raw tables to every model of the warehouse.

Each property builds (once) the DataFrame of one model from the models it
depends on, so one query plan is composed per output and Catalyst optimizes
it as a whole. The only eager steps are two tiny aggregates read back as
scalars: the spine bounds and the last fact day, which are then inlined as
literals so they can be pushed into filters.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from revspine.operators import billing, marts, revenue, staging, temporal
from revspine.schemas import RAW_TABLES
from revspine.session import new_output_dir, prepare_session
from revspine.functions.sizing import partitions_for_rows
from revspine.sources.raw import read_raw
from revspine.sources.sinks import store

DEFAULT_AS_OF = dt.date(2025, 12, 31)
# Day rows per part of a month in the stored fact: what one late event rewrites.
PART_ROWS = 5_000_000
STAGING_NAMES = {
    "stage_customers": "stg_customers", "stage_plans": "stg_plans",
    "stage_subscriptions": "stg_subscriptions", "stage_events": "stg_events",
    "stage_invoices": "stg_invoices", "stage_invoice_lines": "stg_invoice_lines",
}


class Warehouse:
    """Models of the subscription-billing warehouse over one set of raw tables.

    ``raw`` maps raw table names to DataFrames; tables a query does not touch
    need not be given. ``as_of`` closes open coverage windows.
    """

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], as_of=DEFAULT_AS_OF,
                 spine_start=None, spine_end=None, checkpoint_runs: bool = False):
        self.spark = prepare_session(spark)
        self.raw = dict(raw)
        self.as_of = temporal._date(as_of)
        self._spine_override = (spine_start, spine_end)
        # Jobs that derive many outputs from the MRR runs set this, so the
        # histories behind them are computed once and read from a checkpoint.
        self.checkpoint_runs = checkpoint_runs

    @classmethod
    def from_path(cls, spark: SparkSession, base: str, tables=RAW_TABLES, fmt: str = "parquet", **kw) -> "Warehouse":
        """Scan the raw tables under ``base`` (lazily; only the tables used are read)."""
        prepare_session(spark)
        raw = _LazyRaw(spark, base, tables, fmt)
        wh = cls(spark, {}, **kw)
        wh.raw = raw
        return wh

    # ------------------------------------------------------------ staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stage_customers(self.raw["raw_customers"])

    @cached_property
    def stg_plans(self) -> DataFrame:
        return staging.stage_plans(self.raw["raw_plans"])

    @cached_property
    def stg_subscriptions(self) -> DataFrame:
        return staging.stage_subscriptions(self.raw["raw_subscriptions"])

    @cached_property
    def stg_events(self) -> DataFrame:
        return staging.stage_events(self.raw["raw_subscription_events"])

    @cached_property
    def stg_invoices(self) -> DataFrame:
        return staging.stage_invoices(self.raw["raw_invoices"])

    @cached_property
    def stg_invoice_lines(self) -> DataFrame:
        return staging.stage_invoice_lines(self.raw["raw_invoice_lines"])

    # ------------------------------------------------------------ calendar
    @cached_property
    def _profile(self) -> tuple[dt.date, dt.date, int]:
        return temporal.snapshot_profile(self.stg_subscriptions, self.as_of)

    @cached_property
    def spine_bounds(self) -> tuple[dt.date, dt.date]:
        lo, hi = self._spine_override
        if lo is not None and hi is not None:
            return temporal._date(lo), temporal._date(hi)
        data_lo, data_hi, _ = self._profile
        return (temporal._date(lo) if lo else data_lo, temporal._date(hi) if hi else data_hi)

    @cached_property
    def day_partitions(self) -> int:
        """Partitions for exploding runs into days, from an upper bound on the day rows."""
        return partitions_for_rows(self.stg_subscriptions, self._profile[2])

    @cached_property
    def date_spine(self) -> DataFrame:
        return temporal.spine_frame(self.spark, *self.spine_bounds)

    @cached_property
    def coverage_periods(self) -> DataFrame:
        return temporal.coverage_periods(self.stg_subscriptions, self.as_of)

    # ------------------------------------------------------------ histories
    @cached_property
    def change_points(self) -> DataFrame:
        return temporal.change_points(self.delivered_events, self.stg_subscriptions)

    @cached_property
    def status_segments(self) -> DataFrame:
        return temporal.status_segments(None, None, self.change_points)

    @cached_property
    def plan_segments(self) -> DataFrame:
        return temporal.plan_segments(None, None, self.change_points)

    @property
    def delivered_events(self) -> DataFrame:
        """Events as delivered, copies included, for results that copies cannot change.

        Histories, replayed states and windows between events pick events by a
        total order or by distinct days, so they need no search for copies.
        """
        return _staged_events_no_dedup(self.raw["raw_subscription_events"])

    @cached_property
    def status_runs(self) -> DataFrame:
        return temporal.status_runs(self.coverage_periods, self.status_segments, *self.spine_bounds)

    @cached_property
    def plan_runs(self) -> DataFrame:
        return temporal.plan_runs(self.coverage_periods, self.plan_segments, *self.spine_bounds)

    @cached_property
    def status_daily(self) -> DataFrame:
        return temporal.status_daily(self.coverage_periods, self.status_segments, *self.spine_bounds,
                                     partitions=self.day_partitions)

    @cached_property
    def plan_daily(self) -> DataFrame:
        return temporal.plan_daily(self.coverage_periods, self.plan_segments, *self.spine_bounds,
                                   partitions=self.day_partitions)

    # ------------------------------------------------------------ revenue
    @cached_property
    def _priced_runs(self) -> DataFrame:
        runs = temporal.history_runs(self.coverage_periods, self.change_points, *self.spine_bounds)
        return revenue.price_runs(runs, self.stg_plans)

    @property
    def mrr_runs(self) -> DataFrame:
        return self.stored_runs if self.checkpoint_runs else self._priced_runs

    @cached_property
    def contract_mrr_daily(self) -> DataFrame:
        return revenue.contract_mrr_daily(self.mrr_runs, self.day_partitions)

    @cached_property
    def stored_runs(self) -> DataFrame:
        """The priced runs written once to the shared folder.

        Outputs that read the runs twice (once for the last fact day, once for
        the result) read this copy instead of recomputing the histories; being
        files in the shared folder, it also survives the loss of executors.
        """
        return store(self._priced_runs, new_output_dir(self.spark, "mrr-runs"))

    @cached_property
    def last_fact_day(self) -> dt.date | None:
        return revenue.last_fact_day(self.stored_runs)

    @cached_property
    def customer_mrr_daily(self) -> DataFrame:
        return revenue.customer_mrr_daily(self.mrr_runs, self.day_partitions)

    @cached_property
    def customer_runs(self) -> DataFrame:
        return revenue.customer_runs(self.mrr_runs)

    @cached_property
    def customer_mrr_monthly(self) -> DataFrame:
        return revenue.customer_mrr_monthly_from_runs(self.fct_mrr_runs)

    @cached_property
    def mrr_movements(self) -> DataFrame:
        return revenue.mrr_movements(self.customer_mrr_monthly)

    @cached_property
    def mrr_movements_prior_close(self) -> DataFrame:
        return revenue.mrr_movements_prior_close_from_runs(self.stored_fact_runs, self.last_fact_day)

    @cached_property
    def closing_mrr(self) -> DataFrame:
        """Customer MRR on each month's closing day (months with a row that day)."""
        return revenue.closing_rows_from_runs(self.stored_fact_runs, self.last_fact_day or self.as_of)

    @cached_property
    def first_paid(self) -> DataFrame:
        return revenue.first_paid(self.stg_invoices)

    @cached_property
    def enrich_invoice_lines(self) -> DataFrame:
        return revenue.enrich_invoice_lines(self.stg_invoice_lines, self.stg_invoices, self.stg_plans)

    # ------------------------------------------------------------ marts
    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.date_spine)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return marts.dim_customer(self.stg_customers, self.first_paid)

    @cached_property
    def dim_plan(self) -> DataFrame:
        return marts.dim_plan(self.stg_plans)

    @cached_property
    def dim_subscription(self) -> DataFrame:
        return marts.dim_subscription(self.coverage_periods)

    @cached_property
    def fct_mrr_daily(self) -> DataFrame:
        return marts.fct_mrr_daily(self.contract_mrr_daily)

    @cached_property
    def fact_by_month(self) -> DataFrame:
        """``fct_mrr_daily`` as it is stored, with the part of the month that each row belongs to."""
        (lo, hi), days = self.spine_bounds, self._profile[2]
        months = (hi.year - lo.year) * 12 + hi.month - lo.month + 1
        tasks = partitions_for_rows(self.stg_subscriptions, days, PART_ROWS)
        return revenue.fact_by_month(self.mrr_runs, tasks, max(1, -(-days // months // PART_ROWS)))

    @cached_property
    def fct_mrr_runs(self) -> DataFrame:
        """The daily MRR fact in interval form: one row per constant run."""
        return self.mrr_runs.select("subscription_id", "customer_id", "plan_id", "daily_status", "mrr",
                                    "run_from", "run_to")

    @cached_property
    def stored_fact_runs(self) -> DataFrame:
        """``fct_mrr_runs`` read from the checkpointed copy of the runs."""
        return self.stored_runs.select("subscription_id", "customer_id", "plan_id", "daily_status", "mrr",
                                       "run_from", "run_to")

    @cached_property
    def fct_subscription_events(self) -> DataFrame:
        return marts.fct_subscription_events(self.stg_events)

    @cached_property
    def fct_invoice_lines(self) -> DataFrame:
        return marts.fct_invoice_lines(self.enrich_invoice_lines)

    # ------------------------------------------------------------ billing
    @cached_property
    def billing_periods(self) -> DataFrame:
        return billing.billing_periods(self.coverage_periods, self.stg_plans, self.delivered_events)

    @cached_property
    def plan_changes(self) -> DataFrame:
        return billing.schedule_plan_changes(self.stg_events, self.stg_plans, self.billing_periods)

    def model(self, name: str) -> DataFrame:
        """A model by its published name (``stage_*`` names map to staging)."""
        return getattr(self, STAGING_NAMES.get(name, name))

    def keep(self, name: str, path: str) -> DataFrame:
        """Store a model in the new folder ``path``. Models first asked for after it read the stored rows."""
        stored = store(self.model(name), path)
        vars(self)[STAGING_NAMES.get(name, name)] = stored
        return stored


def _staged_events_no_dedup(raw: DataFrame) -> DataFrame:
    from revspine.functions.columns import utc_wall_clock
    return raw.select("event_id", utc_wall_clock("occurred_at").alias("occurred_at"), "effective_date",
                      "subscription_id", "customer_id", "event_type", "old_plan_id", "new_plan_id")


class _LazyRaw(dict):
    """Raw tables scanned on first use."""

    def __init__(self, spark, base, tables, fmt):
        super().__init__()
        self._spark, self._base, self._tables, self._fmt = spark, base, tuple(tables), fmt

    def __missing__(self, table):
        if table not in self._tables:
            raise KeyError(table)
        df = read_raw(self._spark, self._base, table, self._fmt)
        self[table] = df
        return df
