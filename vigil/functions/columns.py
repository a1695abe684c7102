"""Column-level building blocks.

The clock is always an explicit ``as_of`` argument, turned into a TIMESTAMP_NTZ
literal on the driver. Look-back bounds are folded into literals as well, so
filters such as ``sent_at >= <literal>`` reach the Parquet scan as pushed
predicates and prune row groups by their min/max statistics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The end of the bundled data; every time-dependent job defaults to it.
DEFAULT_AS_OF = "2024-12-31 23:59:59"


def as_datetime(value: str | dt.datetime | dt.date | None) -> dt.datetime:
    """Parse a clock value; a bare date means its last second."""
    if value is None:
        value = DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time(23, 59, 59))
    text = str(value).strip().replace("T", " ")
    if len(text) == 10:
        return dt.datetime.fromisoformat(text + " 23:59:59")
    return dt.datetime.fromisoformat(text)


def as_date(value: str | dt.datetime | dt.date | None) -> dt.date:
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    return as_datetime(value).date()


def ts_lit(value: str | dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal (wall-clock time meaning UTC)."""
    moment = as_datetime(value)
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def date_lit(value: str | dt.date | dt.datetime) -> Column:
    return F.expr(f"DATE '{as_date(value).isoformat()}'")


def hours_before(as_of, hours: float) -> dt.datetime:
    return as_datetime(as_of) - dt.timedelta(hours=hours)


def days_before(as_of, days: float) -> dt.datetime:
    return as_datetime(as_of) - dt.timedelta(days=days)


def day_start(day) -> dt.datetime:
    return dt.datetime.combine(as_date(day), dt.time())


def day_end(day) -> dt.datetime:
    """The last second of a calendar day, the clock of a run "at the end of" it."""
    return dt.datetime.combine(as_date(day), dt.time(23, 59, 59))


def on_day(col: str | Column, day) -> Column:
    """``col`` falls on the calendar date of ``day``, written as a pushable range."""
    c = F.col(col) if isinstance(col, str) else col
    start = day_start(day)
    return (c >= ts_lit(start)) & (c < ts_lit(start + dt.timedelta(days=1)))


def norm(col: str | Column) -> Column:
    """Comparison key for free text: surrounding white space trimmed, lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c, F.lit(" \t\n\r\x0b\x0c")))


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true; a NULL condition does not count."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def pct(part: Column, whole: Column, places: int | None = None) -> Column:
    """100 * part / whole as a double, NULL on a zero whole, optionally rounded."""
    value = F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
    return F.round(value, places) if places is not None else value


def string_key(col: Column) -> Column:
    """Text form of a value for positional comparison; -0.0 is written as 0.0."""
    return col.cast("string")
