"""Jobs over the vintage feed: the current table and its quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import vintages as V
from tidemark.sources.catalog import Catalog
from tidemark.sources.tables import Tables
from tidemark.plans.sql_common import CURRENT_CTE, is_numeric, num, usable

DEFAULT_AS_OF = "2026-06-30"


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The current table of the feed at ``root``."""
    return V.current_observations(Tables(spark, root).observations)


def observations_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One row per panel, series and date holding the latest vintage's value."""
    return current_table(spark, root).select(*V.CURRENT_COLUMNS)


def catalog_join(spark: SparkSession, root: str) -> DataFrame:
    """Current rows of configured series with alias, frequency and position."""
    cat = Catalog(Tables(spark, root).indicator_catalog)
    return V.catalog_join(current_table(spark, root), cat.broadcast())


def lookback_days(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 3653) -> DataFrame:
    """Current rows of the ``days`` before ``as_of``."""
    return V.lookback_days(current_table(spark, root), as_of, days)


def lookback_years(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, years: int = 1) -> DataFrame:
    """Current rows within whole calendar years before ``as_of``."""
    return V.lookback_years(current_table(spark, root), as_of, years)


def revision_summary(spark: SparkSession, root: str) -> DataFrame:
    """Keys revised across vintages, with first and latest value."""
    return V.revision_summary(Tables(spark, root).observations)


def publication_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per series, days from period to first vintage."""
    return V.publication_lag(Tables(spark, root).observations)


def series_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per panel and series, a profile of the current values."""
    return V.series_quality_report(current_table(spark, root))


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which feed series each panel carries, and whether it can complete an index or snapshot."""
    t = Tables(spark, root)
    cat = Catalog(t.indicator_catalog)
    return V.catalog_coverage(
        t.panels, current_table(spark, root),
        [s.series_id for s in cat.feed_series],
        [s.series_id for s in cat.feed_index_series],
        [s.series_id for s in cat.snapshot_series if s.origin == "feed"])


def frequency_check(spark: SparkSession, root: str) -> DataFrame:
    """Dates off each series' catalog calendar, and the widest gap."""
    t = Tables(spark, root)
    cat = Catalog(t.indicator_catalog)
    return V.frequency_check(current_table(spark, root), cat.broadcast())


# -- result SQL (DuckDB, tables as views) ---------------------------------


OBSERVATIONS_UPSERT_SQL = f"""WITH {CURRENT_CTE}
SELECT panel_id, series_id, obs_date, value, realtime_start, loaded_at, vintages FROM current_t"""

CATALOG_JOIN_SQL = f"""WITH {CURRENT_CTE}
SELECT c.panel_id, c.series_id, c.obs_date, c.value, k.alias, k.frequency, k.position
FROM current_t c JOIN indicator_catalog k ON c.series_id = k.series_id"""

LOOKBACK_DAYS_SQL = f"""WITH {CURRENT_CTE}
SELECT panel_id, series_id, obs_date, value FROM current_t
WHERE obs_date BETWEEN DATE '2026-06-30' - 3653 AND DATE '2026-06-30'"""

LOOKBACK_YEARS_SQL = f"""WITH {CURRENT_CTE}
SELECT panel_id, series_id, obs_date, value FROM current_t
WHERE obs_date BETWEEN CAST(DATE '2026-06-30' - INTERVAL 12 MONTH AS DATE) AND DATE '2026-06-30'"""

REVISION_SUMMARY_SQL = f"""WITH v AS (
  SELECT panel_id, series_id, obs_date, realtime_start,
         arg_max_null(value, (loaded_at, coalesce(value, ''))) AS value
  FROM (SELECT DISTINCT * FROM observations WHERE obs_date IS NOT NULL)
  GROUP BY panel_id, series_id, obs_date, realtime_start),
k AS (
  SELECT panel_id, series_id, obs_date,
         trim(arg_min_null(value, realtime_start)) AS first_value, trim(arg_max_null(value, realtime_start)) AS latest_value,
         CAST(count(*) AS INTEGER) AS vintages,
         CAST(max(realtime_start) - min(realtime_start) AS INTEGER) AS days_to_final
  FROM v GROUP BY panel_id, series_id, obs_date HAVING count(*) >= 2)
SELECT panel_id, series_id, obs_date, first_value, latest_value, vintages,
       {usable('latest_value')} - {usable('first_value')} AS change, days_to_final FROM k"""

PUBLICATION_LAG_SQL = """WITH f AS (
  SELECT series_id, CAST(CAST(timezone('UTC', arg_min(loaded_at, (realtime_start, loaded_at))) AS DATE) - obs_date AS INTEGER) AS lag
  FROM observations WHERE obs_date IS NOT NULL GROUP BY panel_id, series_id, obs_date)
SELECT series_id, count(*) AS keys, CAST(quantile_disc(lag, 0.5) AS INTEGER) AS median_lag,
       max(lag) AS max_lag, count(*) FILTER (WHERE lag > 30) AS late
FROM f GROUP BY series_id"""

SERIES_QUALITY_REPORT_SQL = f"""WITH {CURRENT_CTE},
c AS (SELECT *, {usable('value')} IS NOT NULL AS ok,
             ({is_numeric('value')} AND isnan({num('value')})) AS is_nan,
             (value IS NULL OR trim(value) = '' OR trim(value) = '.') AS miss FROM current_t)
SELECT panel_id, series_id, count(*) AS rows, count(*) FILTER (WHERE ok) AS numeric,
       count(*) FILTER (WHERE is_nan) AS nan, count(*) FILTER (WHERE miss) AS missing,
       count(*) - count(*) FILTER (WHERE ok) - count(*) FILTER (WHERE is_nan) - count(*) FILTER (WHERE miss) AS other,
       min(obs_date) FILTER (WHERE ok) AS first_date, max(obs_date) FILTER (WHERE ok) AS last_date
FROM c GROUP BY panel_id, series_id"""

CATALOG_COVERAGE_SQL = f"""WITH {CURRENT_CTE},
present AS (SELECT DISTINCT panel_id, series_id FROM current_t WHERE {usable('value')} IS NOT NULL),
grid AS (
  SELECT p.panel_id, k.series_id, k.in_index, k.in_snapshot, pr.series_id IS NOT NULL AS present
  FROM panels p CROSS JOIN (SELECT * FROM indicator_catalog WHERE origin = 'feed') k
  LEFT JOIN present pr ON pr.panel_id = p.panel_id AND pr.series_id = k.series_id)
SELECT panel_id, series_id, present,
       bool_and(present OR NOT in_index) OVER (PARTITION BY panel_id) AS index_ready,
       bool_and(present OR NOT in_snapshot) OVER (PARTITION BY panel_id) AS snapshot_ready
FROM grid"""

FREQUENCY_CHECK_SQL = f"""WITH {CURRENT_CTE},
r AS (SELECT c.panel_id, c.series_id, c.obs_date, k.frequency, k.week_end
      FROM current_t c JOIN indicator_catalog k ON c.series_id = k.series_id
      WHERE {usable('c.value')} IS NOT NULL),
g AS (SELECT *, obs_date - lag(obs_date) OVER (PARTITION BY panel_id, series_id ORDER BY obs_date) AS gap,
             CASE WHEN frequency = 'd' THEN isodow(obs_date) IN (6, 7)
                  WHEN frequency = 'w' THEN dayname(obs_date) <> week_end ELSE false END AS off
      FROM r)
SELECT panel_id, series_id, frequency, count(*) AS dates, count(*) FILTER (WHERE off) AS off_calendar,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY panel_id, series_id, frequency"""

OBSERVATIONS_HISTORY_SQL = """WITH v AS (
  SELECT panel_id, series_id, obs_date, realtime_start, trim(value) AS value FROM (
    SELECT *, row_number() OVER (PARTITION BY panel_id, series_id, obs_date, realtime_start
                                 ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
    FROM observations WHERE obs_date IS NOT NULL) WHERE rn = 1),
c AS (SELECT *, lag(value) OVER w AS before, row_number() OVER w AS i FROM v
      WINDOW w AS (PARTITION BY panel_id, series_id, obs_date ORDER BY realtime_start)),
s AS (SELECT * FROM c WHERE i = 1 OR value IS DISTINCT FROM before)
SELECT panel_id, series_id, obs_date, realtime_start AS valid_from,
       CAST(coalesce(lead(realtime_start) OVER (PARTITION BY panel_id, series_id, obs_date ORDER BY realtime_start) - 1,
                     DATE '9999-12-31') AS DATE) AS valid_to, value
FROM s"""
