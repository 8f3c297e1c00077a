"""Scores as they were really shown, and snapshot versions rebuilt from their changes."""

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from tidemark.operators import vintages as V
from tidemark.plans import index, jobs, runs
from tidemark.sinks.version_history import read_versions, steps, store_versions
from tests.compare import assert_same, spark_rows


def test_realtime_scores_equal_runs_on_what_had_arrived(spark, scratch, root):
    found = spark_rows(index.realtime_index(spark, root))
    assert len(found.drop_duplicates(["panel_id", "as_of"])) == len(found)
    for day in ("2026-02-15", "2026-06-30"):
        then = f"{scratch}/then-{random.random()}"
        for table, arrival in (("observations", "loaded_at"), ("tone_records", "ingested_at")):
            spark.read.parquet(f"{root}/{table}.parquet").where(F.to_date(arrival) <= day).write.parquet(f"{then}/{table}.parquet")
        spark.read.parquet(f"{root}/indicator_catalog.parquet").write.parquet(f"{then}/indicator_catalog.parquet")
        mine = found[found["as_of"].astype(str) == day].drop(columns="as_of")
        assert_same(index.latest_score(spark, then, as_of=day), mine)


def test_a_row_is_kept_once_per_version_however_long_it_was_known(spark):
    """Made-up arrivals: a value taken back and given again, and a series that is no column."""
    day = lambda n: dt.date(2026, 1, n)
    values = [("A", 5, 5, 1.0), ("B", 5, 7, 3.0), ("A", 5, 8, None), ("B", 5, 9, None), ("A", 5, 20, 1.0), ("B", 5, 20, 3.0),
              ("X", 6, 10, 4.0), ("X", 6, 12, None), ("A", 6, 13, None)]
    values = spark.createDataFrame([(1, s, day(d), day(since), v) for s, d, since, v in values],
                                   "panel_id long, series_id string, date date, since date, value double")
    rows = V.rows_by_arrival(values, ["A", "B"])
    assert {(r.date.day, r.since.day, r.until and r.until.day, r.a, r.b) for r in rows.collect()} == {
        (5, 5, 7, 1.0, None), (5, 7, 8, 1.0, 3.0), (5, 8, 9, None, 3.0), (5, 20, None, 1.0, 3.0), (6, 10, 12, None, None)}
    known = rows.select("panel_id", "date", "a", "b", F.col("since").alias("first"),
                        F.coalesce(F.date_sub("until", 1), F.lit(day(22))).alias("last"))
    assert {(r.as_of.day, r.like.day) for r in V.days_alike(known, ["a", "b"]).collect()} == {
        (5, 5), (6, 5), (7, 7), (8, 8), (10, 10), (11, 10), (20, 7), (21, 7), (22, 7)}


def _versions(spark, n):
    """Made-up snapshot versions: dates move on, values are revised, some repeat, and some are no numbers."""
    rng, points, rows = random.Random(9), [(f"d{i}", float(i)) for i in range(30)], []
    for v in range(1, n + 1):
        points = points[rng.randint(0, 3):] + [(f"d{30 + v}", rng.choice([1.0, float("nan"), float("inf"), -0.0])), ("soon", 1.0)]
        points[5] = (points[5][0], float(v))
        points = points + points[7:9]
        rows += [(100 * p + v, p, v, (f"t{v}", "s"), {"A": list(points), "B": [("x", 1.0)], "C": points[::-1] if v % 4 else []}) for p in (1, 2)]
    point = "array<struct<d:string,v:double>>"
    return spark.createDataFrame(rows, f"run_id long, panel_id long, version int, meta struct<updated:string,source:string>, data map<string,{point}>")


def test_versions_come_back_from_their_changes(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    docs = _versions(spark, 23)
    whole, parts = (tempfile.mkdtemp(dir=scratch) for _ in range(2))
    assert store_versions(docs, whole) and not store_versions(docs, whole)
    for a, b in ((0, 4), (4, 5), (3, 17), (17, 23)):
        store_versions(docs.where((F.col("version") > a) & (F.col("version") <= b)), parts)
    expected = spark_rows(docs)
    for store in (whole, parts):
        assert_same(read_versions(spark, store).select(docs.columns), expected)
    one = spark.createDataFrame([(2, 17)], "panel_id long, version int")
    assert_same(read_versions(spark, whole, one).select(docs.columns), spark_rows(docs.where("panel_id = 2 AND version = 17")))


def test_unchanged_observations_are_not_stored_again():
    points = [{"d": f"{i}", "v": float("nan") if i == 4 else float(i)} for i in range(100)]
    assert steps(points, points[3:] + [{"d": "new", "v": None}]) == [
        {"start": 4, "n": 97, "new": None}, {"start": 0, "n": 0, "new": [{"d": "new", "v": None}]}]


def test_published_versions_are_rebuilt(spark, root):
    expected = runs.snapshot_document(spark, root).join(
        runs.snapshot_publish_versions(spark, root).select("run_id", "panel_id", "version"), "run_id")
    assert_same(jobs.snapshot_history(spark, root).select(expected.columns), spark_rows(expected))
