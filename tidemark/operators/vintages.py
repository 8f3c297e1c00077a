"""The vintage feed: revisions, the current table and feed-quality reports.

Observations arrive as vintages: the same (panel, series, date) can be
served again later with another value. The current table keeps, per key,
the value of the latest vintage. Everything here is expressed as grouped
aggregation of ordered structs, which Spark combines map-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_date
from tidemark.functions.numeric import is_numeric_text, numeric_value, usable_number
from tidemark.functions.params import as_date, year_start

KEY = ["panel_id", "series_id", "obs_date"]
CURRENT_COLUMNS = KEY + ["value", "realtime_start", "loaded_at", "vintages"]


def dated(obs: DataFrame) -> DataFrame:
    """Observations with a date; rows with a NULL obs_date belong in quarantine."""
    return obs.where(F.col("obs_date").isNotNull())


def undated(obs: DataFrame) -> DataFrame:
    """The quarantine of observations that cannot be keyed (NULL obs_date)."""
    return obs.where(F.col("obs_date").isNull())


def vintage_rows(obs: DataFrame, prepartitioned: bool = True) -> DataFrame:
    """One row per key and realtime_start: the row loaded last, then greatest text.

    With ``prepartitioned`` the input is hash-partitioned on the key once, so
    this and the per-key step that follows share that single shuffle
    (grouping on key plus realtime_start is satisfied by the key's hashing).
    """
    src = dated(obs)
    if prepartitioned:
        src = src.repartition(*KEY)
    return (src.groupBy(*KEY, "realtime_start")
            .agg(F.max(F.struct("loaded_at", "value")).alias("best"))
            .select(*KEY, "realtime_start", "best.loaded_at", "best.value"))


def current_from_vintages(vintages: DataFrame) -> DataFrame:
    """Collapse per-vintage rows to the current table (see ``current_observations``)."""
    win = F.max(F.struct("realtime_start", "loaded_at", "value"))
    return (vintages.groupBy(*KEY)
            .agg(win.alias("w"), F.count(F.lit(1)).cast("int").alias("vintages"))
            .select(*KEY, F.trim("w.value").alias("value"), "w.realtime_start", "w.loaded_at", "vintages"))


def current_observations(obs: DataFrame) -> DataFrame:
    """The current table: one row per (panel, series, date) from the latest vintage.

    The winner has the latest realtime_start, then the latest loaded_at,
    then the greater value text. Its value is trimmed and kept even when it
    is a missing marker, so a revision to missing stays visible.
    ``vintages`` counts distinct realtime_start values. Exact duplicate rows
    change nothing and row order never matters.
    """
    return current_from_vintages(vintage_rows(obs))


def current_rows(obs: DataFrame) -> DataFrame:
    """Observations as rows of a current table that can be merged further (see ``merge_current``)."""
    return merge_current(dated(obs).select(*KEY, "value", "realtime_start", "loaded_at", F.array("realtime_start").alias("starts")))


def merge_current(rows: DataFrame) -> DataFrame:
    """Of rows with the same key, the one that ``current_observations`` would choose, with the starts of all vintages.

    Merging in any order and any number of steps gives the same rows as merging everything at once.
    """
    win = F.max(F.struct("realtime_start", "loaded_at", "value"))
    return (rows.groupBy(*KEY).agg(win.alias("w"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("starts")))).alias("starts"))
            .select(*KEY, "w.value", "w.realtime_start", "w.loaded_at", "starts"))


def current_view(rows: DataFrame) -> DataFrame:
    """The current table, as ``current_observations`` gives it, from merged rows."""
    return rows.select(*KEY, F.trim("value").alias("value"), "realtime_start", "loaded_at", F.size("starts").alias("vintages"))


def dated_vintages(rows: DataFrame) -> DataFrame:
    """One row per vintage with ``opens``, whether the value differs from that of the vintage before, and ``valid_to``.

    ``valid_to`` is the day before the value next changes, 9999-12-31 if it never does. Takes observations or earlier
    results of its own, and gives the same rows in however many steps they are merged.
    """
    by_start = Window.partitionBy(*KEY).orderBy("realtime_start")
    value = F.struct(F.trim("value"))  # a struct tells a NULL value from no vintage before
    before = F.lag(value).over(by_start)
    changes = vintage_rows(rows).withColumn("opens", before.isNull() | ~before.eqNullSafe(value))
    following = F.min(F.when(F.col("opens"), F.col("realtime_start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    return changes.withColumn("valid_to", F.coalesce(F.date_sub(following, 1), F.lit("9999-12-31").cast("date")))


def value_history(vintages: DataFrame) -> DataFrame:
    """Which value of each observation was valid from when to when, without gaps or overlaps."""
    return vintages.where("opens").select(*KEY, F.col("realtime_start").alias("valid_from"), "valid_to", F.trim("value").alias("value"))


def values_by_arrival(obs: DataFrame) -> DataFrame:
    """Which value the current table held from which UTC day of arrival on: ``(key, since, value)``, by raw text."""
    day = utc_date("loaded_at")
    by_day = (dated(obs).groupBy(*KEY, day.alias("since")).agg(F.max(F.struct("realtime_start", "loaded_at", "value")).alias("w")))
    so_far = Window.partitionBy(*KEY).orderBy("since").rowsBetween(Window.unboundedPreceding, 0)
    return by_day.select(*KEY, "since", F.max("w").over(so_far)["value"].alias("value"))


def rows_by_arrival(values: DataFrame, series: Sequence[str]) -> DataFrame:
    """Each date's row of values, one column per series, as it was known from ``since`` until the day before ``until``.

    ``values(panel_id, series_id, date, since, value)`` holds what became known on which day; a NULL takes the value
    before it back. A date has a row while any series has a value on it, also one that is not in ``series``.
    """
    by_series = Window.partitionBy("panel_id", "date", "series_id").orderBy("since")
    there = F.col("value").isNotNull().cast("int")
    changes = (values.withColumn("_more", there - F.coalesce(F.lag(there).over(by_series), F.lit(0)))
               .groupBy("panel_id", "date", "since")
               .agg(F.sum("_more").alias("_more"),
                    *(F.max(F.when(F.col("series_id") == s, F.struct("value"))).alias(s.lower()) for s in series)))
    by_day = Window.partitionBy("panel_id", "date").orderBy("since")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    return (changes.select("panel_id", "date", "since", F.lead("since").over(by_day).alias("until"),
                           F.sum("_more").over(so_far).alias("_there"),
                           *(F.last(s.lower(), ignorenulls=True).over(so_far)["value"].alias(s.lower()) for s in series))
            .where("_there > 0").drop("_there"))


def days_alike(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each panel and day ``as_of``, the first day ``like`` it: the one on which the panel had the same rows.

    ``rows(panel_id, date, first, last)`` count from day ``first`` to day ``last``. Only the days on which a row comes
    or goes are looked at, so no row is copied to the days between.
    """
    # A hash skips NULLs, so it is also told where they are.
    mark = F.xxhash64("date", *(c for x in columns for c in (F.col(x).isNull(), F.col(x)))).cast("decimal(38,0)")
    turns = (rows.select("panel_id", F.col("first"), F.date_add("last", 1).alias("gone"), mark.alias("mark"))
             .select("panel_id", F.inline(F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("n"), "mark"),
                                                  F.struct(F.col("gone").alias("day"), F.lit(-1).alias("n"), (-F.col("mark")).alias("mark")))))
             .groupBy("panel_id", "day").agg(F.sum("n").alias("n"), F.sum("mark").alias("mark")))
    by_day = Window.partitionBy("panel_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    spans = turns.select("panel_id", "day", F.date_sub(F.lead("day").over(by_day), 1).alias("end"),
                         F.sum("n").over(so_far).alias("n"), F.sum("mark").over(so_far).alias("mark")).where("n > 0")
    return spans.select("panel_id", F.min("day").over(Window.partitionBy("panel_id", "n", "mark")).alias("like"),
                        F.explode(F.sequence("day", "end")).alias("as_of"))


def revision_summary(obs: DataFrame) -> DataFrame:
    """Keys revised at least once: first and latest value, and the change."""
    v = vintage_rows(obs)
    agg = (v.groupBy(*KEY)
           .agg(F.min_by("value", "realtime_start").alias("first_raw"),
                F.max_by("value", "realtime_start").alias("latest_raw"),
                F.count(F.lit(1)).cast("int").alias("vintages"),
                F.min("realtime_start").alias("rs_min"),
                F.max("realtime_start").alias("rs_max"))
           .where(F.col("vintages") >= 2))
    first, latest = F.trim("first_raw"), F.trim("latest_raw")
    return agg.select(
        *KEY, first.alias("first_value"), latest.alias("latest_value"), "vintages",
        (usable_number(latest) - usable_number(first)).alias("change"),
        F.datediff("rs_max", "rs_min").alias("days_to_final"))


def publication_lag(obs: DataFrame, late_days: int = 30) -> DataFrame:
    """Per series, how many days after its period each first vintage arrives.

    The first vintage of a key is its earliest realtime_start, then earliest
    loaded_at; its lag runs from obs_date to the UTC date of loaded_at.
    ``median_lag`` is the lower median. The per-series step only merges
    small partial aggregates, so a series holding most rows is no hot spot.
    """
    first = (dated(obs).groupBy(*KEY)
             .agg(F.min(F.struct("realtime_start", "loaded_at")).alias("f"))
             .select("series_id", F.datediff(utc_date("f.loaded_at"), "obs_date").alias("lag")))
    return (first.groupBy("series_id")
            .agg(F.count(F.lit(1)).alias("keys"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("int").alias("median_lag"),
                 F.max("lag").cast("int").alias("max_lag"),
                 F.count_if(F.col("lag") > late_days).alias("late")))


def series_quality_report(current: DataFrame) -> DataFrame:
    """Per panel and series: usable, NaN, missing and other values, and their span."""
    v = F.col("value")
    num = numeric_value(v)
    usable = is_numeric_text(v) & ~F.isnan(num)
    nan = is_numeric_text(v) & F.isnan(num)
    missing = v.isNull() | (F.trim(v) == "") | (F.trim(v) == ".")
    return (current.groupBy("panel_id", "series_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(usable).alias("numeric"),
                 F.count_if(nan).alias("nan"),
                 F.count_if(missing).alias("missing"),
                 F.min(F.when(usable, F.col("obs_date"))).alias("first_date"),
                 F.max(F.when(usable, F.col("obs_date"))).alias("last_date"))
            .withColumn("other", F.col("rows") - F.col("numeric") - F.col("nan") - F.col("missing"))
            .select("panel_id", "series_id", "rows", "numeric", "nan", "missing", "other",
                    "first_date", "last_date"))


def lookback_days(current: DataFrame, as_of: Column | str | dt.date, days: int) -> DataFrame:
    """Current rows with as_of minus ``days`` <= obs_date <= as_of."""
    end = as_date(as_of)
    return (current.where(F.col("obs_date").between(F.date_sub(end, days), end))
            .select("panel_id", "series_id", "obs_date", "value"))


def lookback_years(current: DataFrame, as_of: Column | str | dt.date, years: int = 1) -> DataFrame:
    """Current rows within whole calendar years before as_of (month-end clamped)."""
    end = as_date(as_of)
    return (current.where(F.col("obs_date").between(year_start(end, years), end))
            .select("panel_id", "series_id", "obs_date", "value"))


def catalog_join(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep configured series only and attach alias, frequency and position.

    ``catalog`` is the broadcast catalog; series ids match exactly.
    """
    return (current.join(catalog.select("series_id", "alias", "frequency", "position"), "series_id")
            .select("panel_id", "series_id", "obs_date", "value", "alias", "frequency", "position"))


def catalog_coverage(panels: DataFrame, current: DataFrame, feed_series: list[str],
                     index_series: list[str], snapshot_series: list[str]) -> DataFrame:
    """Which feed series each panel carries with at least one usable value.

    Every panel gets one row per feed series (generated, not joined), with
    panel-level readiness for the index and the snapshot.
    """
    present = (current.where(usable_number("value").isNotNull())
               .where(F.col("series_id").isin(*feed_series))
               .groupBy("panel_id", "series_id").agg(F.lit(True).alias("present")))
    grid = panels.select("panel_id", F.explode(F.array(*[F.lit(s) for s in feed_series])).alias("series_id"))
    g = grid.join(present, ["panel_id", "series_id"], "left").withColumn(
        "present", F.coalesce("present", F.lit(False)))
    w = Window.partitionBy("panel_id")

    def ready(ids: list[str]) -> Column:
        return F.coalesce(F.bool_and(F.when(F.col("series_id").isin(*ids), F.col("present"))).over(w), F.lit(False))

    return g.select("panel_id", "series_id", "present",
                    ready(index_series).alias("index_ready"), ready(snapshot_series).alias("snapshot_ready"))


def frequency_check(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Dates that break a series' catalog calendar, and its widest gap.

    Daily series should fall on weekdays; weekly series on their week_end.
    Only usable values of catalog series count.
    """
    rows = (current.where(usable_number("value").isNotNull())
            .join(catalog.select("series_id", "frequency", "week_end"), "series_id"))
    w = Window.partitionBy("panel_id", "series_id").orderBy("obs_date")
    off = (F.when(F.col("frequency") == "d", F.dayofweek("obs_date").isin(1, 7))
           .when(F.col("frequency") == "w", F.date_format("obs_date", "EEEE") != F.col("week_end"))
           .otherwise(F.lit(False)))
    gaps = rows.withColumn("gap", F.datediff("obs_date", F.lag("obs_date").over(w)))
    return (gaps.groupBy("panel_id", "series_id", "frequency")
            .agg(F.count(F.lit(1)).alias("dates"), F.count_if(off).alias("off_calendar"),
                 F.max("gap").cast("int").alias("max_gap_days")))
