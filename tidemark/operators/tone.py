"""News tone: the daily volume-weighted economic tone of each panel.

Records can be delivered twice as identical rows, so every measure first
reduces to one row per record. That reduction shuffles on the record id,
which spreads evenly however skewed panels, outlets or days are; the
per-day and per-code steps after it merge small partial aggregates only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_date
from tidemark.functions.params import as_date
from tidemark.functions.themes import ECONOMIC_PREFIX, is_economic, theme_codes

HOUR_MICROS = 3_600_000_000
#: A sketch of outlets has two to this power of registers.
SKETCH_BITS = 12


def economic_records(tone: DataFrame, start: Column | str | dt.date | None = None,
                     end: Column | str | dt.date | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Economic news records with their UTC publication date, one row per record.

    ``carry`` names further columns of ``tone`` to keep; copies of a record agree on them.

    ``start`` and ``end`` bound the publication date; the bound is also
    stated on ``published_at`` itself so the Parquet scan can skip row groups.
    """
    src = tone.where(is_economic("themes"))
    if start is not None:
        s = as_date(start)
        src = src.where(F.col("published_at") >= F.to_timestamp(s) - F.expr("INTERVAL 1 DAY"))
        src = src.where(utc_date("published_at") >= s)
    if end is not None:
        e = as_date(end)
        src = src.where(F.col("published_at") < F.to_timestamp(F.date_add(e, 2)))
        src = src.where(utc_date("published_at") <= e)
    both = F.col("tone").isNotNull() & F.col("volume").isNotNull()
    return (src.select("panel_id", utc_date("published_at").alias("date"), "record_id", "source",
                       F.when(both, F.col("tone") * F.col("volume")).alias("tv"),
                       F.when(both, F.col("volume")).alias("vol"), *carry)
            .groupBy("panel_id", "date", "record_id", *carry)
            .agg(F.max("source").alias("source"), F.max("tv").alias("tv"), F.max("vol").alias("vol")))


def tone_from_sums(tv: Column, vol: Column) -> Column:
    """sum(tone * volume) / sum(volume); NULL when the volume sum is 0 or absent."""
    return F.when(vol != 0, tv / vol)


def daily_tone(tone: DataFrame, start=None, end=None) -> DataFrame:
    """Per panel and UTC day with economic news: volume-weighted tone and record count.

    A record is economic when one of its ';'-separated theme codes starts
    with ``ECON_`` exactly. Records without tone or volume count in
    ``records`` but not in the tone.
    """
    return tone_of_records(economic_records(tone, start, end))


def tone_of_records(records: DataFrame) -> DataFrame:
    """The daily tone of ``economic_records``."""
    return (records.groupBy("panel_id", "date")
            .agg(F.sum("tv").alias("tv"), F.sum("vol").alias("vol"), F.count(F.lit(1)).alias("records"))
            .select("panel_id", "date", tone_from_sums(F.col("tv"), F.col("vol")).alias("tone"), "records"))


def tone_coverage(tone: DataFrame) -> DataFrame:
    """Per panel and day with economic news: distinct outlets and distinct records.

    The outlet count is exact: it comes from a pre-aggregated level keyed by
    (panel, day, outlet) that follows the record reduction, which costs no
    more than a sketch and meets any error bound.
    """
    per_source = (economic_records(tone)
                  .groupBy("panel_id", "date", "source")
                  .agg(F.count(F.lit(1)).alias("n")))
    return (per_source.groupBy("panel_id", "date")
            .agg(F.count("source").alias("sources"), F.sum("n").alias("records")))


def outlet_summaries(tone: DataFrame) -> DataFrame:
    """One row per panel and day with economic news: a sketch of its outlets, and how many records there were.

    Sketches can be merged, so the outlets of any span of days follow from these rows alone.
    """
    return (economic_records(tone).groupBy("panel_id", "date")
            .agg(F.hll_sketch_agg("source", F.lit(SKETCH_BITS)).alias("outlets"), F.count("*").alias("records")))


def outlet_reach(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Distinct outlets and records of the ``days`` up to each day, from ``outlet_summaries``.

    The number of outlets is an estimate, 1.6% off as a rule, and exact while it is small.
    """
    span = Window.partitionBy("panel_id").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    return (summaries.select("panel_id", "date", F.hll_union_agg("outlets").over(span).alias("outlets"),
                             F.sum("records").over(span).alias("records"))
            .select("panel_id", "date", F.coalesce(F.hll_sketch_estimate("outlets"), F.lit(0)).alias("sources"), "records"))


def tone_late_arrivals(tone: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per UTC publication day: records, records later than ``late_hours``, worst delay."""
    first = (tone.groupBy("record_id")
             .agg(F.min(F.struct("ingested_at", "published_at")).alias("f"))
             .select(utc_date("f.published_at").alias("date"),
                     (F.unix_micros("f.ingested_at") - F.unix_micros("f.published_at")).alias("delay")))
    return (first.groupBy("date")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("delay") > late_hours * HOUR_MICROS).alias("late"),
                 F.floor(F.max("delay") / HOUR_MICROS).cast("long").alias("max_delay_hours")))


def theme_code_counts(tone: DataFrame, prefix: str = ECONOMIC_PREFIX) -> DataFrame:
    """Records per theme code, and whether the economic filter accepts the code."""
    pairs = (tone.where(F.col("themes").isNotNull())
             .select("record_id", F.explode(F.array_distinct(theme_codes("themes"))).alias("code"))
             .groupBy("code", "record_id").agg(F.lit(1).alias("one")))
    return (pairs.groupBy("code").agg(F.count(F.lit(1)).alias("records"))
            .withColumn("economic", F.col("code").startswith(prefix)))


def tone_calendar_series(spine: DataFrame, daily: DataFrame) -> DataFrame:
    """Tone on every spine day, carrying the latest earlier spine day's tone.

    ``carried`` is true when the value comes from an earlier day, false when
    it is the day's own, NULL when there is no value yet.
    """
    j = spine.join(daily.select("panel_id", "date", "tone"), ["panel_id", "date"], "left")
    w = Window.partitionBy("panel_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    src = F.last(F.when(F.col("tone").isNotNull(), F.struct(F.col("date").alias("d"), F.col("tone").alias("t"))),
                 ignorenulls=True).over(w)
    return (j.withColumn("s", src)
            .select("panel_id", "date", F.col("s.t").alias("tone"),
                    F.when(F.col("s").isNotNull(), F.col("s.d") < F.col("date")).alias("carried")))
