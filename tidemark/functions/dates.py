"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MICROS_PER_DAY = 86_400_000_000
MILLIS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text naming a real day as a DATE; NULL for anything else.

    Surrounding spaces, single-digit fields and impossible days such as
    2026-02-29 all give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_stamp_text(ts: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss UTC`` in real UTC."""
    micros = F.unix_micros(_col(ts))
    day = F.floor(micros / F.lit(MICROS_PER_DAY))
    secs = F.floor((micros - day * F.lit(MICROS_PER_DAY)) / F.lit(1_000_000)).cast("int")
    return F.format_string(
        "%s %02d:%02d:%02d UTC",
        F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
        F.floor(secs / 3600).cast("int"),
        F.floor((secs % 3600) / 60).cast("int"),
        (secs % 60).cast("int"),
    )


def epoch_millis(d: Column | str) -> Column:
    """Milliseconds since 1970-01-01T00:00:00 UTC at the start of a DATE."""
    return F.unix_date(_col(d)).cast("long") * F.lit(MILLIS_PER_DAY)


def week_label(d: Column | str, week_end: str = "Wednesday") -> Column:
    """The first day on or after ``d`` that falls on ``week_end``."""
    return F.next_day(F.date_sub(_col(d), 1), week_end[:3])
