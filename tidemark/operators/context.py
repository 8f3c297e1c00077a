"""What was known at a given moment: values of the vintage feed as of any time, and joined to news records.

Whether an observation counts at a moment depends on what had arrived by then. Each series is gone through once in the
order of arrival, which gives the moments at which its latest known value changed. News records and those moments are
then one sequence per panel, in which values are carried forward.
"""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_date
from tidemark.functions.numeric import usable_number
from tidemark.functions.themes import is_economic
from tidemark.operators.align import forward_fill
from tidemark.operators.vintages import dated

_STEPS = "panel_id bigint, series_id string, since bigint, value double"


def known_value_steps(obs: DataFrame) -> DataFrame:
    """``(panel_id, series_id, since, value)``: when each series' latest known value changed, in microseconds.

    The latest known value is the one of the greatest obs_date whose latest vintage, of those arrived, is a number. It
    is NULL while there is none. A task handles one series of a panel.
    """
    def sweep(rows: pd.DataFrame) -> pd.DataFrame:
        best, usable, days, steps, said = {}, {}, [], [], None
        for at, batch in rows.sort_values("at").groupby("at"):
            for day, start, text, number in zip(batch["day"], batch["start"], batch["value"], batch["number"], strict=True):
                rank = (start, at, text is not None, text or "")
                if day in best and rank <= best[day]:
                    continue
                best[day] = rank
                if pd.isna(number):
                    usable.pop(day, None)
                else:
                    usable[day] = number
                    heappush(days, -day)
            while days and -days[0] not in usable:
                heappop(days)
            now = usable[-days[0]] if days else None
            if now != said:
                steps.append((rows["panel_id"].iat[0], rows["series_id"].iat[0], at, now))
                said = now
        return pd.DataFrame(steps, columns=["panel_id", "series_id", "since", "value"])

    return (dated(obs).select("panel_id", "series_id", F.unix_micros("loaded_at").alias("at"), F.unix_date("obs_date").alias("day"),
                              F.unix_date("realtime_start").alias("start"), "value", usable_number("value").alias("number"))
            .groupBy("panel_id", "series_id").applyInPandas(sweep, _STEPS))


def news_context(news: DataFrame, obs: DataFrame, series: Sequence[str]) -> DataFrame:
    """Every economic news record with the value of each series as known when it was published.

    A panel's records are filled day by day, so a panel with most of the news is spread over many tasks.
    """
    names = [s.lower() for s in series]
    records = (news.where(is_economic("themes")).groupBy("record_id")
               .agg(F.max(F.struct("panel_id", "published_at", "tone")).alias("r")).select("record_id", "r.*"))
    # What arrived at the very moment of publication was known.
    moments = (known_value_steps(obs.where(F.col("series_id").isin(*series)))
               .select("panel_id", F.struct(F.col("since").alias("micros"), F.lit(0).alias("news")).alias("at"),
                       *(F.when(F.col("series_id") == s, F.struct("value")).alias(n) for s, n in zip(series, names, strict=True)))
               .groupBy("panel_id", "at").agg(*(F.max(n).alias(n) for n in names)))
    published = records.withColumn("at", F.struct(F.unix_micros("published_at").alias("micros"), F.lit(1).alias("news")))
    rows = published.unionByName(moments, allowMissingColumns=True)
    # Records published at one moment share what was known, so they need no order among themselves.
    filled = forward_fill(rows, names, date_col="at", bucket=utc_date(F.timestamp_micros("at.micros")))
    return filled.where("at.news = 1").select("record_id", "panel_id", "published_at", "tone", *(F.col(f"{n}.value").alias(n) for n in names))
