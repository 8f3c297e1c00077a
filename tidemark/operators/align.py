"""Aligning mixed-frequency series into complete wide panels.

The long frame holds one row per (panel, series, date, value). Alignment
picks a date spine, pivots the index features into columns (the maximum
wins among same-day values), carries each feature's last known value
forward and drops warm-up rows where some feature has no value yet.

Every step is keyed by ``keys`` (default ``panel_id``). The pivot is a
conditional aggregate, combined map-side before one shuffle on
(keys, date); the fill is a window partitioned by ``keys``. A panel's rows
are bounded by its calendar, so no partition holds more than one panel's
dates however skewed the raw rows are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import week_label
from tidemark.functions.numeric import usable_number
from tidemark.functions.params import as_date, year_start

PANEL = ("panel_id",)


def union_series(*frames: DataFrame) -> DataFrame:
    """Union long frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def feed_long(current: DataFrame) -> DataFrame:
    """Usable current values as long rows: numeric text, not NaN; every series."""
    return (current.select("panel_id", "series_id", F.col("obs_date").alias("date"),
                           usable_number("value").alias("value"))
            .where(F.col("value").isNotNull()))


def tone_long(daily: DataFrame, series_id: str) -> DataFrame:
    """Daily tone as long rows under ``series_id``; days without a tone give no row."""
    return (daily.where(F.col("tone").isNotNull())
            .select("panel_id", F.lit(series_id).alias("series_id"), "date", F.col("tone").alias("value")))


def window_rows(long: DataFrame, as_of: Column | str | dt.date, years: int = 1) -> DataFrame:
    """Long rows dated within the calendar years ending at ``as_of``, both ends included."""
    end = as_date(as_of)
    return long.where(F.col("date").between(year_start(end, years), end))


def date_spine(long: DataFrame, keys: Sequence[str] = PANEL) -> DataFrame:
    """Every (keys, date) on which any series has a row."""
    return long.select(*keys, "date").distinct()


def calendar_spine(panels: DataFrame, as_of: Column | str | dt.date, days: int = 365) -> DataFrame:
    """``days`` consecutive calendar days ending at ``as_of`` for every panel.

    Generated per panel row with ``sequence``: no join, and every panel gets
    exactly ``days`` rows.
    """
    end = as_date(as_of)
    return panels.select("panel_id", F.explode(F.sequence(F.date_sub(end, days - 1), end)).alias("date"))


def spine_join(spine: DataFrame, long: DataFrame, as_of: Column | str | dt.date | None = None,
               days: int | None = None, keys: Sequence[str] = PANEL) -> DataFrame:
    """Left-join a spine to long rows; spine days without a row keep one NULL row.

    When the spine's date range is known (``as_of`` and ``days``) the long
    side is restricted to it before the shuffle.
    """
    if as_of is not None and days is not None:
        end = as_date(as_of)
        long = long.where(F.col("date").between(F.date_sub(end, days - 1), end))
    return spine.join(long, [*keys, "date"], "left")


def pivot_series(long: DataFrame, series: Sequence[str], keys: Sequence[str] = PANEL,
                 date_col: str = "date") -> DataFrame:
    """One row per (keys, date) with one column per series (its id in lower case).

    Each column is the maximum value of that series on that date; other
    series still add their dates, with NULL features.
    """
    aggs = [F.max(F.when(F.col("series_id") == s, F.col("value"))).alias(s.lower()) for s in series]
    return long.groupBy(*keys, date_col).agg(*aggs)


def forward_fill(panel: DataFrame, features: Sequence[str], keys: Sequence[str] = PANEL,
                 date_col: str = "date", bucket: Column | None = None) -> DataFrame:
    """Carry each feature's last non-NULL value forward, with no staleness limit.

    By default one task fills one panel, which a calendar bounds. A panel of many more rows is filled in buckets:
    ``bucket`` must never fall as ``date_col`` rises, such as the hour of a time stamp. Each bucket is filled by itself,
    and what earlier buckets ended with is carried over their last values alone. ``keys`` may then be empty.
    """
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(Window.unboundedPreceding, 0)
        return panel.withColumns({f: F.last(f, ignorenulls=True).over(w) for f in features})
    rows = panel.withColumn("_bucket", bucket)
    ends = rows.groupBy(*keys, "_bucket").agg(
        *(F.max_by(f, F.when(F.col(f).isNotNull(), F.col(date_col))).alias(f) for f in features))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*(F.col(k).alias(f"_key{i}") for i, k in enumerate([*keys, "_bucket"])),
                          *(F.last(f, ignorenulls=True).over(earlier).alias(f"_before{i}") for i, f in enumerate(features)))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate([*keys, "_bucket"])])
    inside = Window.partitionBy(*keys, "_bucket").orderBy(date_col).rowsBetween(Window.unboundedPreceding, 0)
    filled = rows.withColumns({f: F.last(f, ignorenulls=True).over(inside) for f in features})
    return filled.join(carried, same).select(*(
        F.coalesce(c, f"_before{list(features).index(c)}").alias(c) if c in features else F.col(c) for c in panel.columns))


def complete_cases(panel: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows on which every feature has a value."""
    cond = reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in features])
    return panel.where(cond)


def align_panel(long: DataFrame, series: Sequence[str], as_of: Column | str | dt.date,
                keys: Sequence[str] = PANEL, windowed: bool = True, pivoted: bool = False) -> DataFrame:
    """Complete observed-date panel for the year ending at ``as_of``.

    Rows outside the window are dropped first, so older values never seed
    the fill. The spine is every windowed date with any row, feature or not.
    Set ``windowed=False`` when the caller has already restricted the rows,
    and ``pivoted=True`` when they are what ``pivot_series`` returns.
    """
    features = [s.lower() for s in series]
    rows = window_rows(long, as_of) if windowed else long
    wide = rows if pivoted else pivot_series(rows, series, keys)
    return complete_cases(forward_fill(wide, features, keys), features).select(*keys, "date", *features)


def align_calendar(long: DataFrame, spine: DataFrame, series: Sequence[str],
                   as_of: Column | str | dt.date, days: int = 365) -> DataFrame:
    """Complete panel on every calendar day of the spine, weekends included."""
    features = [s.lower() for s in series]
    end = as_date(as_of)
    rows = long.where(F.col("date").between(F.date_sub(end, days - 1), end))
    wide = spine.join(pivot_series(rows, series), ["panel_id", "date"], "left")
    return complete_cases(forward_fill(wide, features), features).select("panel_id", "date", *features)


def resample(long: DataFrame, frequency: str = "week", week_end: str = "Wednesday",
             keys: Sequence[str] = PANEL) -> DataFrame:
    """One mean value per (keys, series, period), with the number ``n`` of values behind it.

    ``frequency`` is ``day`` or ``week`` and names the column that holds the period: the day itself, or the week's
    closing day, a weekday called ``week_end``.
    """
    if frequency not in ("day", "week"):
        raise ValueError("frequency must be day or week")
    period = F.col("date") if frequency == "day" else week_label("date", week_end)
    return (long.withColumn(frequency, period).groupBy(*keys, "series_id", frequency)
            .agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("n")))


def weekly_resample(long: DataFrame, week_end: str = "Wednesday",
                    keys: Sequence[str] = PANEL) -> DataFrame:
    """One mean value per (keys, series, week), labelled by the week's closing day."""
    return resample(long, "week", week_end, keys)


def weekly_panel(long: DataFrame, series: Sequence[str], as_of: Column | str | dt.date,
                 week_end: str = "Wednesday") -> DataFrame:
    """Complete weekly panel: weekly means of the last year, pivoted and carried forward."""
    features = [s.lower() for s in series]
    weekly = weekly_resample(window_rows(long, as_of), week_end)
    wide = pivot_series(weekly, series, date_col="week")
    return (complete_cases(forward_fill(wide, features, date_col="week"), features)
            .select("panel_id", "week", *features))


def staleness_report(long: DataFrame, series: Sequence[str], as_of: Column | str | dt.date) -> DataFrame:
    """Age of each feature's last value on ``as_of``, since the fill has no limit."""
    end = as_date(as_of)
    last = [F.max(F.when((F.col("series_id") == s) & (F.col("date") <= end), F.col("date"))).alias(f"d{i}")
            for i, s in enumerate(series)]
    per_panel = long.groupBy("panel_id").agg(*last)
    entries = F.array(*[F.struct(F.lit(s).alias("series_id"), F.col(f"d{i}").alias("last_date"))
                        for i, s in enumerate(series)])
    return (per_panel.select("panel_id", F.inline(entries))
            .select("panel_id", "series_id", "last_date",
                    F.datediff(end, "last_date").alias("age_days"),
                    F.coalesce(F.col("last_date") >= year_start(end), F.lit(False)).alias("in_window")))
