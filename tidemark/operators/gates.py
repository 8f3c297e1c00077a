"""Deciding snapshot runs at the moment their fate is fixed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.catalog import Series


def gate_decisions(runs: DataFrame, payloads: DataFrame, series: Sequence[Series], wait: str) -> DataFrame:
    """One row per run in ``runs(run_id, started_at)``: when it was decided, and how its gate stood then.

    ``payloads(run_id, series_id, payload_id, fetched_at, verdict)`` may be of any run. A run passes as soon as the last
    payload of each of its ``series`` is good; a failed one decides nothing, since a retry may follow. What has not
    passed ``wait`` after the start is decided then. ``failures`` counts the series without a good payload,
    ``first_failure`` is the first of them and ``missing`` names those without any payload, in catalog order.
    """
    deadline = F.col("started_at") + F.expr(f"INTERVAL {wait}")
    runs = runs.select("run_id", deadline.alias("deadline"))
    names = F.create_map(*(F.lit(x) for i, s in enumerate(series) for x in (s.series_id, i)))
    tried = (payloads.select("run_id", names[F.col("series_id")].alias("place"), "payload_id", "fetched_at",
                             (F.col("verdict") == "ok").cast("int").alias("ok"))
             .where("place IS NOT NULL").join(runs, "run_id").where("fetched_at <= deadline"))
    # A payload changes how many series are good by what it says, less what the series' payload before it said.
    attempts = Window.partitionBy("run_id", "place").orderBy("fetched_at", F.desc("payload_id"))
    by_time = Window.partitionBy("run_id").orderBy("fetched_at").rangeBetween(Window.unboundedPreceding, 0)
    good = F.sum("change").over(by_time)
    tried = tried.withColumn("change", F.col("ok") - F.coalesce(F.lag("ok").over(attempts), F.lit(0))).withColumn("good", good)
    passing = F.min(F.when(F.col("good") == len(series), F.col("fetched_at"))).over(Window.partitionBy("run_id"))
    last = (tried.withColumn("passing", passing).where("passing IS NULL OR fetched_at <= passing").groupBy("run_id", "place", "passing")
            .agg(F.max_by("ok", F.struct("fetched_at", -F.col("payload_id"))).alias("ok"))
            .groupBy("run_id", "passing").agg(F.map_from_entries(F.collect_list(F.struct("place", "ok"))).alias("state")))
    places = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(s.alias).alias("alias")) for i, s in enumerate(series)))
    state = F.coalesce("state", F.create_map().cast("map<int,int>"))
    failed = F.filter(places, lambda s: F.coalesce(state[s["i"]], F.lit(0)) == 0)
    missing = F.filter(places, lambda s: state[s["i"]].isNull())
    return (runs.join(last, "run_id", "left")
            .select("run_id", F.coalesce("passing", "deadline").alias("decided_at"), F.col("passing").isNotNull().alias("passed"),
                    F.try_element_at(failed, F.lit(1))["alias"].alias("first_failure"), F.size(failed).alias("failures"),
                    F.transform(missing, lambda s: s["alias"]).alias("missing")))
