"""Jobs that build and align each panel's long frame of indicator values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.params import as_date, year_start
from tidemark.operators import align as A
from tidemark.operators import tone as N
from tidemark.operators import vintages as V
from tidemark.sources.catalog import Catalog
from tidemark.sources.tables import Tables
from tidemark.plans.sql_common import (CURRENT_CTE, DAILY_TONE_CTE, aligned_cte, all_present, fill_cols, long_cte,
                                       pivot_cols, year_back)

DEFAULT_AS_OF = "2026-06-30"


def long_frame(spark: SparkSession, root: str, start=None, end=None) -> tuple[DataFrame, Catalog]:
    """Each panel's long frame (current feed values plus daily tone) and the catalog.

    ``start`` and ``end`` optionally bound the dates; the bounds reach the
    Parquet scans of both the feed and the news records.
    """
    t = Tables(spark, root)
    cat = Catalog(t.indicator_catalog)
    obs = t.observations
    if start is not None:
        obs = obs.where(F.col("obs_date") >= as_date(start))
    if end is not None:
        obs = obs.where(F.col("obs_date") <= as_date(end))
    feed = A.feed_long(V.current_observations(obs))
    tone = A.tone_long(N.daily_tone(t.tone_records, start, end), cat.tone_series_id)
    return A.union_series(feed, tone), cat


def _index_ids(cat: Catalog) -> list[str]:
    return [s.series_id for s in cat.index_series]


def union_series(spark: SparkSession, root: str) -> DataFrame:
    """Numeric current values of every series plus the daily tone series."""
    long, _ = long_frame(spark, root)
    return long.select("panel_id", "series_id", "date", "value")


def date_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every date on which a panel has any numeric value."""
    long, _ = long_frame(spark, root)
    return A.date_spine(long)


def calendar_spine(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    """The same run of calendar days for every panel."""
    return A.calendar_spine(Tables(spark, root).panels, as_of, days)


def spine_join(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    """Calendar spine left-joined to the long frame."""
    end = as_date(as_of)
    long, _ = long_frame(spark, root, start=F.date_sub(end, days - 1), end=end)
    spine = A.calendar_spine(Tables(spark, root).panels, as_of, days)
    return A.spine_join(spine, long, as_of, days).select("panel_id", "date", "series_id", "value")


def pivot_series(spark: SparkSession, root: str) -> DataFrame:
    """One row per observed date, one column per index feature (maximum wins)."""
    long, cat = long_frame(spark, root)
    return A.pivot_series(long, _index_ids(cat)).select("panel_id", "date", *cat.index_features)


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """The pivoted panel with each feature carried forward."""
    long, cat = long_frame(spark, root)
    wide = A.pivot_series(long, _index_ids(cat))
    return A.forward_fill(wide, cat.index_features).select("panel_id", "date", *cat.index_features)


def complete_cases(spark: SparkSession, root: str) -> DataFrame:
    """Filled panel rows on which every feature has a value."""
    long, cat = long_frame(spark, root)
    filled = A.forward_fill(A.pivot_series(long, _index_ids(cat)), cat.index_features)
    return A.complete_cases(filled, cat.index_features).select("panel_id", "date", *cat.index_features)


def aligned_panel(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> tuple[DataFrame, Catalog]:
    """The complete observed-date panel for the year ending at ``as_of``, and the catalog."""
    end = as_date(as_of)
    long, cat = long_frame(spark, root, start=year_start(end), end=end)
    return A.align_panel(long, _index_ids(cat), end), cat


def align_panel(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each panel aligned on its observed dates for the year ending at ``as_of``."""
    return aligned_panel(spark, root, as_of)[0]


def align_calendar(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    """Each panel aligned on every calendar day of the year ending at ``as_of``."""
    end = as_date(as_of)
    long, cat = long_frame(spark, root, start=F.date_sub(end, days - 1), end=end)
    spine = A.calendar_spine(Tables(spark, root).panels, as_of, days)
    return A.align_calendar(long, spine, _index_ids(cat), as_of, days)


def weekly_resample(spark: SparkSession, root: str, week_end: str = "Wednesday") -> DataFrame:
    """Weekly means of every series, labelled by the week's closing day."""
    long, _ = long_frame(spark, root)
    return A.weekly_resample(long, week_end).select("panel_id", "series_id", "week", "value", "n")


def weekly_panel(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, week_end: str = "Wednesday") -> DataFrame:
    """Each panel aligned on weekly means of the last year."""
    end = as_date(as_of)
    long, cat = long_frame(spark, root, start=year_start(end), end=end)
    return A.weekly_panel(long, _index_ids(cat), as_of, week_end)


def staleness_report(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Age of every feature's last value on ``as_of``."""
    long, cat = long_frame(spark, root)
    return A.staleness_report(long, _index_ids(cat), as_of)


# -- result SQL (DuckDB, tables as views) ---------------------------------

_BASE = f"WITH {CURRENT_CTE}, {DAILY_TONE_CTE}, {long_cte()}"
_SPINE = """spine AS (SELECT panel_id, CAST(d AS DATE) AS date FROM panels,
          generate_series(DATE '2026-06-30' - 364, DATE '2026-06-30', INTERVAL 1 DAY) g(d))"""

UNION_SERIES_SQL = f"{_BASE} SELECT panel_id, series_id, date, value FROM long_t"

DATE_SPINE_SQL = f"{_BASE} SELECT DISTINCT panel_id, date FROM long_t"

CALENDAR_SPINE_SQL = f"WITH {_SPINE} SELECT panel_id, date FROM spine"

SPINE_JOIN_SQL = f"""{_BASE}, {_SPINE}
SELECT s.panel_id, s.date, l.series_id, l.value FROM spine s
LEFT JOIN long_t l ON s.panel_id = l.panel_id AND s.date = l.date"""

PIVOT_SERIES_SQL = f"""{_BASE}
SELECT panel_id, date,
         {pivot_cols()}
FROM long_t GROUP BY panel_id, date"""

FORWARD_FILL_SQL = f"""{_BASE}, piv AS ({PIVOT_SERIES_SQL.split(_BASE)[1]})
SELECT panel_id, date,
         {fill_cols()}
FROM piv"""

COMPLETE_CASES_SQL = f"""{_BASE}, piv AS ({PIVOT_SERIES_SQL.split(_BASE)[1]}),
fill AS (SELECT panel_id, date,
         {fill_cols()}
  FROM piv)
SELECT * FROM fill WHERE {all_present()}"""

ALIGN_PANEL_SQL = f"""{_BASE}, {aligned_cte('2026-06-30')}
SELECT * FROM aligned_t"""

ALIGN_CALENDAR_SQL = f"""{_BASE}, {_SPINE},
piv AS (SELECT s.panel_id, s.date,
         {pivot_cols('l')}
  FROM spine s LEFT JOIN long_t l ON s.panel_id = l.panel_id AND s.date = l.date
  GROUP BY s.panel_id, s.date),
fill AS (SELECT panel_id, date,
         {fill_cols()}
  FROM piv)
SELECT * FROM fill WHERE {all_present()}"""

_WEEK = "CAST(date + ((3 - isodow(date) + 7) % 7) * INTERVAL 1 DAY AS DATE)"

WEEKLY_RESAMPLE_SQL = f"""{_BASE}
SELECT panel_id, series_id, {_WEEK} AS week, avg(value) AS value, count(*) AS n
FROM long_t GROUP BY panel_id, series_id, week"""

WEEKLY_PANEL_SQL = f"""{_BASE},
w AS (SELECT panel_id, series_id, {_WEEK} AS week, avg(value) AS value FROM long_t
      WHERE date BETWEEN {year_back("DATE '2026-06-30'")} AND DATE '2026-06-30'
      GROUP BY panel_id, series_id, week),
piv AS (SELECT panel_id, week,
         {pivot_cols()}
  FROM w GROUP BY panel_id, week),
fill AS (SELECT panel_id, week,
         {fill_cols('week')}
  FROM piv)
SELECT * FROM fill WHERE {all_present()}"""

STALENESS_REPORT_SQL = f"""{_BASE},
ps AS (SELECT DISTINCT l.panel_id, k.series_id FROM long_t l
       CROSS JOIN (SELECT series_id FROM indicator_catalog WHERE in_index) k),
last AS (SELECT panel_id, series_id, max(date) AS last_date FROM long_t
         WHERE date <= DATE '2026-06-30' GROUP BY panel_id, series_id)
SELECT ps.panel_id, ps.series_id, l.last_date,
       CAST(DATE '2026-06-30' - l.last_date AS INTEGER) AS age_days,
       coalesce(l.last_date >= {year_back("DATE '2026-06-30'")}, false) AS in_window
FROM ps LEFT JOIN last l ON ps.panel_id = l.panel_id AND ps.series_id = l.series_id"""
