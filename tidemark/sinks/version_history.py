"""Every version of every snapshot in little space: stored as changes, with a full copy now and then.

Most of a version's observations are those of the version before. Each series is stored as steps: either a run of the
previous version's observations, by place, or new ones. Every ``FULL_COPY``-th version of a panel is stored whole, so a
version is rebuilt from at most that many rows, however long the panel's history is.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sinks.batches import new_batch_id, read_table, write_batch

FULL_COPY = 10
_POINTS = "array<struct<d:string,v:double>>"
_STEPS = f"array<struct<start:int,n:int,new:{_POINTS}>>"


def steps(before: list[dict], now: list[dict]) -> list[dict]:
    """How to make ``now`` from ``before``. Values are compared bit by bit, so NaN equals itself."""
    def same(points: list[dict]) -> list[tuple]:
        return [(p["d"], None if p["v"] is None else struct.pack("d", p["v"])) for p in points]

    old, new = same(before), same(now)
    places, out, at = {p: i for i, p in reversed(list(enumerate(old)))}, [], -1
    for point, key in zip(now, new, strict=True):
        if 0 <= at < len(old) and old[at] == key:
            out[-1]["n"] += 1
        elif key in places:
            at = places[key]
            out.append({"start": at + 1, "n": 1, "new": None})
        else:
            if not out or out[-1]["new"] is None:
                out.append({"start": 0, "n": 0, "new": []})
            out[-1]["new"].append(point)
            at = -2
        at += 1
    return out


def store_versions(docs: DataFrame, store: str) -> bool:
    """Adds the versions in ``docs(run_id, panel_id, version, meta, data)`` that ``store`` does not hold yet.

    Versions of a panel must come in order, in one call or in many. False if there was nothing to add.
    """
    spark = docs.sparkSession
    known = read_table(spark, store)
    if known is not None:
        docs = docs.join(known.select("run_id").distinct(), "run_id", "left_anti")
    rows = docs.select("run_id", "panel_id", "version", "meta", F.explode("data").alias("alias", "series"))
    if known is not None:  # the last stored version of a panel is what its next one is compared with
        last = known.groupBy("panel_id").agg(F.max("version").alias("version")).join(docs.select("panel_id").distinct(), "panel_id", "left_semi")
        rows = rows.unionByName(_rebuilt(known, last).withColumn("run_id", F.lit(None).cast("bigint")))
    before = F.lag("series").over(Window.partitionBy("panel_id", "alias").orderBy("version"))
    whole = (F.col("version") - 1) % FULL_COPY == 0
    rows = rows.withColumn("before", F.when(~whole, before)).where("run_id IS NOT NULL")

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [steps(x or [], y) for x, y in zip(b.column("before").to_pylist(), b.column("series").to_pylist(), strict=True)]
            points = pa.list_(pa.struct([("d", pa.string()), ("v", pa.float64())]))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("n", pa.int32()), ("new", points)]))
            yield pa.RecordBatch.from_arrays([*(b.column(i) for i in range(5)), pa.array(found, kind)],
                                             ["run_id", "panel_id", "version", "meta", "alias", "steps"])

    meta = docs.schema["meta"].dataType.simpleString()
    changed = rows.select("run_id", "panel_id", "version", "meta", "alias", "series", "before").mapInArrow(
        change, f"run_id bigint, panel_id bigint, version int, meta {meta}, alias string, steps {_STEPS}").persist()
    some = not changed.isEmpty()
    if some:
        write_batch(changed, store, new_batch_id())
    changed.unpersist()
    return some


def _rebuilt(stored: DataFrame, wanted: DataFrame | None) -> DataFrame:
    """``(panel_id, version, meta, alias, series)`` of the ``wanted`` panels and versions, or of all."""
    block = F.floor((F.col("version") - 1) / FULL_COPY)
    rows = stored.withColumn("block", block)
    if wanted is not None:
        last = wanted.select(F.col("panel_id").alias("p"), F.col("version").alias("last"), block.alias("b"))
        rows = rows.join(last, (F.col("panel_id") == F.col("p")) & (F.col("block") == F.col("b")) & (F.col("version") <= F.col("last")))
    since = Window.partitionBy("panel_id", "alias", "block").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    series = F.aggregate(F.collect_list("steps").over(since), F.array().cast(_POINTS), lambda points, change: F.flatten(
        F.transform(change, lambda s: F.when(s["n"] > 0, F.slice(points, s["start"], s["n"])).otherwise(s["new"]))))
    out = rows.select("*", series.alias("series"))
    return (out if wanted is None else out.where("version = last")).select("run_id", "panel_id", "version", "meta", "alias", "series")


def read_versions(spark: SparkSession, store: str, wanted: DataFrame | None = None) -> DataFrame | None:
    """Versions rebuilt from their changes: those in ``wanted(panel_id, version)``, or all. None if nothing is stored."""
    stored = read_table(spark, store)
    if stored is None:
        return None
    return (_rebuilt(stored, wanted).groupBy("run_id", "panel_id", "version")
            .agg(F.first("meta").alias("meta"), F.map_from_entries(F.collect_list(F.struct("alias", "series"))).alias("data")))
