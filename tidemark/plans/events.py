"""Jobs over event streams: one long panel of many event types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import align as A
from tidemark.sources.tables import read_table

EVENT_TYPES = ("click", "error", "purchase", "signup", "view")


def event_time_panel(spark: SparkSession, root: str, types: tuple[str, ...] = EVENT_TYPES) -> DataFrame:
    """The last known value of every event type at every moment, over all events as one sequence.

    Several values of a type at one moment give their maximum. The panel has a row for every time stamp, far more than
    one task could fill, so it is filled hour by hour.
    """
    events = read_table(spark, root, "events").where(F.col("ts").isNotNull())
    value = F.when(~F.isnan("value"), F.col("value"))
    panel = events.groupBy("ts").agg(*(F.max(F.when(F.col("event_type") == t, value)).alias(t) for t in types))
    # Day and hour as they are written: a session's time zone could put two hours out of order.
    hour = F.struct(F.to_date("ts").alias("day"), F.hour("ts").alias("hour"))
    return A.forward_fill(panel, types, keys=(), date_col="ts", bucket=hour)


EVENT_TIME_PANEL_SQL = "WITH p AS (SELECT ts, " + ", ".join(
    f"max(value) FILTER (WHERE event_type = '{t}' AND NOT isnan(value)) AS {t}" for t in EVENT_TYPES) + """
  FROM events WHERE ts IS NOT NULL GROUP BY ts)
SELECT ts, """ + ", ".join(f"last_value({t} IGNORE NULLS) OVER w AS {t}" for t in EVENT_TYPES) + """
FROM p WINDOW w AS (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
