"""Column expressions with billing meaning.

All timestamp helpers assume a UTC session (see ``revspine.session``); raw
instants are then turned into UTC wall-clock values and UTC dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revspine.schemas import MONEY


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(c) -> Column:
    """An instant as its UTC wall-clock time without a zone."""
    return col(c).cast(T.TimestampNTZType())


def utc_date(c) -> Column:
    """The UTC calendar date of an instant (or of a zone-less wall-clock time)."""
    return F.to_date(col(c))


def event_day(effective="effective_date", occurred="occurred_at") -> Column:
    """The day a lifecycle event applies: its effective date, else the day it occurred."""
    return F.coalesce(col(effective), F.to_date(col(occurred)))


def flag(condition: Column) -> Column:
    """A predicate as a flag that is false, never null, on null input."""
    return F.coalesce(condition, F.lit(False))


def money(c) -> Column:
    """Round half away from zero to cents and type as decimal(18,2)."""
    return F.round(col(c), 2).cast(MONEY)


def exact_ratio(num, den) -> Column:
    """num / den as a double, null when the denominator is zero or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(col(c), "month")


def term_days(months) -> Column:
    """Billing term length in days: 30 for one month, 360 for twelve, else 30 per month."""
    m = col(months)
    return (F.when(m == 1, F.lit(30))
             .when(m == 12, F.lit(360))
             .otherwise(m * 30)).cast("int")


def status_of_event(event_type="event_type") -> Column:
    """The status an event sets: canceled, paused, delinquent, or active for any other type."""
    t = col(event_type)
    return (F.when(t.isin("canceled", "churned"), F.lit("canceled"))
             .when(t == "paused", F.lit("paused"))
             .when(t == "payment_failed", F.lit("delinquent"))
             .otherwise(F.lit("active")))
