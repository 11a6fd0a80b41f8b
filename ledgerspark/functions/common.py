"""Small shared expressions: literals, trailing windows, calendar periods, money types."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TOTAL = "decimal(38,2)"
UNKNOWN_CUSTOMER = "Unknown Customer"

# Defaults shared by the reports: the day after the last loaded payment.
DEFAULT_AS_OF = dt.datetime(2025, 10, 1)
DEFAULT_WINDOW_DAYS = 30

# English month names in calendar order, used for labels and billing columns.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal (ledger dates carry no zone)."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: dt.date | dt.datetime | str) -> Column:
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.strftime("%Y-%m-%d")
    return F.lit(value).cast("date")


def as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def as_date(value) -> dt.date:
    return as_datetime(value).date()


def trailing_window(tx: DataFrame, as_of=DEFAULT_AS_OF, days: int | None = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Rows with ``date >= as_of - days`` and no upper bound; ``days <= 0`` keeps all.

    The bound is a literal, so it reaches the Parquet scan as a pushed filter.
    """
    if days is None or days <= 0:
        return tx
    start = as_datetime(as_of) - dt.timedelta(days=days)
    return tx.where(F.col("date") >= ts_lit(start))


def period_range(kind: str = "month", year: int | None = None, n: int | None = None,
                 as_of=dt.date(2025, 9, 30)) -> tuple[dt.date, dt.date]:
    """The half-open ``[lo, hi)`` day range of a calendar month, quarter or year."""
    ref = as_date(as_of)
    year = ref.year if year is None else int(year)
    if kind == "month":
        month = ref.month if n is None else int(n)
        lo = dt.date(year, month, 1)
        hi = dt.date(year + (month == 12), month % 12 + 1, 1)
    elif kind == "quarter":
        quarter = (ref.month - 1) // 3 + 1 if n is None else int(n)
        lo = dt.date(year, 3 * quarter - 2, 1)
        hi = dt.date(year + (quarter == 4), (3 * quarter) % 12 + 1, 1)
    elif kind == "year":
        lo, hi = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    else:
        raise ValueError(f"unknown period kind {kind!r}")
    return lo, hi


def in_period(tx: DataFrame, kind: str = "month", year: int | None = None, n: int | None = None,
              as_of=dt.date(2025, 9, 30)) -> DataFrame:
    lo, hi = period_range(kind, year, n, as_of)
    return tx.where((F.col("date") >= ts_lit(lo)) & (F.col("date") < ts_lit(hi)))


def year_month(col: str | Column = "date") -> Column:
    return F.date_format(F.col(col) if isinstance(col, str) else col, "yyyy-MM")


def month_label(col: str | Column = "date") -> Column:
    """``January 2025``."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "MMMM yyyy")


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def total(col: str | Column) -> Column:
    """Sum of money as DECIMAL(38,2)."""
    return F.sum(F.col(col) if isinstance(col, str) else col).cast(TOTAL)


def known_name(col: str = "customer_name") -> Column:
    """Not NULL and not the placeholder for an unidentified payer."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(UNKNOWN_CUSTOMER))
