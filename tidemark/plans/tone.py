"""Jobs over news records: daily tone and its coverage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.params import as_date
from tidemark.operators import align as A
from tidemark.operators import tone as N
from tidemark.operators.context import news_context
from tidemark.session import scratch_path
from tidemark.sinks.batches import new_batch_id, read_table, write_batch
from tidemark.sources.catalog import Catalog
from tidemark.sources.tables import Tables
from tidemark.plans.sql_common import DAILY_TONE_CTE, usable

DEFAULT_AS_OF = "2026-06-30"


def daily_tone(spark: SparkSession, root: str) -> DataFrame:
    """Per panel and day, the volume-weighted tone of economic news."""
    return N.daily_tone(Tables(spark, root).tone_records)


def tone_calendar_series(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    """Tone on every calendar day of the last year, carried over quiet days."""
    t = Tables(spark, root)
    spine = A.calendar_spine(t.panels, as_of, days)
    daily = N.daily_tone(t.tone_records, start=F.date_sub(as_date(as_of), days - 1), end=as_of)
    return N.tone_calendar_series(spine, daily)


def tone_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per panel and day, distinct outlets and records behind the tone."""
    return N.tone_coverage(Tables(spark, root).tone_records)


def tone_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """How late news records arrive, per publication day."""
    return N.tone_late_arrivals(Tables(spark, root).tone_records)


def theme_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per theme code, and which codes count as economic."""
    return N.theme_code_counts(Tables(spark, root).tone_records)


def tone_outlet_reach(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """How many outlets carried a panel's economic news in the ``days`` up to each day, from stored daily summaries."""
    store = scratch_path(spark, "outlets")
    write_batch(N.outlet_summaries(Tables(spark, root).tone_records), store, new_batch_id())
    return N.outlet_reach(read_table(spark, store), days)


def news_indicator_context(spark: SparkSession, root: str) -> DataFrame:
    """Where a panel's indicators stood, as known then, when each economic news record was published."""
    t = Tables(spark, root)
    return news_context(t.tone_records, t.observations, [s.series_id for s in Catalog(t.indicator_catalog).feed_index_series])


# -- result SQL (DuckDB, tables as views) ---------------------------------


DAILY_TONE_SQL = f"""WITH {DAILY_TONE_CTE}
SELECT panel_id, date, tone, records FROM daily_t"""

TONE_COVERAGE_SQL = f"""WITH {DAILY_TONE_CTE}
SELECT panel_id, date, count(DISTINCT source) AS sources, count(*) AS records FROM econ GROUP BY panel_id, date"""

TONE_LATE_ARRIVALS_SQL = """WITH r AS (
  SELECT record_id, min(ingested_at) AS ing, min(published_at) AS pub FROM tone_records GROUP BY record_id)
SELECT CAST(timezone('UTC', pub) AS DATE) AS date, count(*) AS records,
       count(*) FILTER (WHERE ing - pub > INTERVAL 24 HOUR) AS late,
       CAST(floor(max(epoch_us(ing) - epoch_us(pub)) / 3600000000) AS BIGINT) AS max_delay_hours
FROM r GROUP BY 1"""

THEME_CODE_COUNTS_SQL = """WITH c AS (
  SELECT DISTINCT record_id, unnest(string_split(themes, ';')) AS code FROM tone_records WHERE themes IS NOT NULL)
SELECT code, count(DISTINCT record_id) AS records, starts_with(code, 'ECON_') AS economic
FROM c WHERE code <> '' GROUP BY code"""

TONE_CALENDAR_SERIES_SQL = f"""WITH {DAILY_TONE_CTE},
spine AS (SELECT panel_id, CAST(d AS DATE) AS date FROM panels,
          generate_series(DATE '2026-06-30' - 364, DATE '2026-06-30', INTERVAL 1 DAY) g(d)),
j AS (SELECT s.panel_id, s.date, t.tone, CASE WHEN t.tone IS NOT NULL THEN s.date END AS src
      FROM spine s LEFT JOIN daily_t t ON s.panel_id = t.panel_id AND s.date = t.date),
f AS (SELECT panel_id, date,
        last_value(tone IGNORE NULLS) OVER w AS tone, last_value(src IGNORE NULLS) OVER w AS src
      FROM j WINDOW w AS (PARTITION BY panel_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT panel_id, date, tone, CASE WHEN src IS NOT NULL THEN src < date END AS carried FROM f"""

OUTLET_REACH_SQL = f"""WITH {DAILY_TONE_CTE}
SELECT d.panel_id, d.date, count(DISTINCT e.source) AS sources, count(*) AS records
FROM daily_t d JOIN econ e ON e.panel_id = d.panel_id AND e.date BETWEEN d.date - 27 AND d.date GROUP BY ALL"""

_SERIES = ("sprd_10_2", "repo_on", "cb_assets", "jobless_init")

NEWS_INDICATOR_CONTEXT_SQL = f"""WITH news AS (
  SELECT DISTINCT record_id, panel_id, published_at, tone FROM tone_records
  WHERE list_bool_or(list_transform(string_split(themes, ';'), lambda c: starts_with(c, 'ECON_')))),
known AS (
  SELECT n.record_id, o.series_id, o.obs_date,
         max_by(struct_pack(v := {usable('o.value')}), (o.realtime_start, o.loaded_at, coalesce(o.value, ''))).v AS value
  FROM news n JOIN observations o ON o.panel_id = n.panel_id AND o.loaded_at <= n.published_at
  WHERE o.obs_date IS NOT NULL AND lower(o.series_id) IN {_SERIES} GROUP BY ALL),
latest AS (SELECT record_id, series_id, arg_max(value, obs_date) AS value FROM known WHERE value IS NOT NULL GROUP BY ALL)
SELECT n.record_id, n.panel_id, n.published_at, n.tone, """ + ", ".join(
    f"max(l.value) FILTER (WHERE lower(l.series_id) = '{s}') AS {s}" for s in _SERIES) + """
FROM news n LEFT JOIN latest l USING (record_id) GROUP BY ALL"""
