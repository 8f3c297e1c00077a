"""Turning plain Python parameters into Spark columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = "Column | str | dt.date"


def as_date(value: Column | str | dt.date) -> Column:
    """A date parameter as a DATE column: a literal, or a per-row column such as a run's as_of."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def year_start(as_of: Column, years: int = 1) -> Column:
    """``as_of`` moved back ``12 * years`` months, clamped to the month's last day."""
    return F.add_months(as_of, -12 * years)


def last_as_of(date: Column) -> Column:
    """The last day whose year, as ``year_start`` begins it, still holds ``date``."""
    # The second is later only for 28 February before a leap year, the first only for 28 February of one.
    return F.greatest(F.add_months(date, 12), F.date_sub(F.add_months(F.date_add(date, 1), 12), 1))
