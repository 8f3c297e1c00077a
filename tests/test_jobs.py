"""Publishing jobs: idempotent landing, vintage merges, index records and snapshot versions."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.plans import feed, ingest, jobs, runs
from tidemark.sinks import publish
from tidemark.sinks.batches import read_table
from tidemark.sources.responses import landed_payloads, write_responses
from tidemark.sources.tables import OBSERVATIONS_SCHEMA, TONE_RECORDS_SCHEMA
from tidemark.streaming import jobs as live
from tests.compare import assert_same, duck, spark_rows


def _out(scratch):
    os.makedirs(scratch, exist_ok=True)
    return tempfile.mkdtemp(prefix="out-", dir=scratch)


def test_landing_is_idempotent(spark, scratch, small_root):
    out = _out(scratch)
    first = jobs.land(spark, small_root, out)
    assert first > 0
    assert jobs.land(spark, small_root, out) == 0
    landed = jobs.landed_records(spark, out)
    expected = ingest.payload_landing(spark, small_root)
    assert landed.count() == expected.count()
    assert set(landed.columns) >= set(expected.columns)


def test_merge_in_slices_equals_batch_upsert(spark, scratch, small_root):
    store = _out(scratch)
    obs = spark.read.parquet(f"{small_root}/observations.parquet")
    us = F.unix_micros("loaded_at")
    q1, q2 = obs.selectExpr("percentile_approx(unix_micros(loaded_at), array(0.33, 0.66))").first()[0]
    for part in (obs.where(us <= q1), obs.where((us > q1) & (us <= q2)), obs.where(us > q2)):
        jobs.merge_observations(part, store)
    current = jobs.current_from_store(spark, store)
    expected = spark_rows(feed.observations_upsert(spark, small_root))
    assert_same(current.select(*expected.columns), expected)
    assert jobs.merge_observations(obs, store) is False


def test_many_small_merges_equal_one(spark, scratch, small_root):
    """In any order, with overlaps and repeats; a small merge rewrites few buckets."""
    store, obs = _out(scratch), spark.read.parquet(f"{small_root}/observations.parquet")
    part = F.pmod(F.xxhash64("obs_date", "loaded_at"), F.lit(10))
    for i in (3, 9, 0, 7, 3, 1, 5, 8, 2, 6, 4):
        jobs.merge_observations(obs.where(part.isin(i, (i + 1) % 10)), store)
    expected = spark_rows(feed.observations_upsert(spark, small_root))
    assert_same(jobs.current_from_store(spark, store).select(*expected.columns), expected)
    read = len(jobs.current_from_store(spark, store).inputFiles())
    written = len(glob.glob(f"{store}/current/data/*/_bucket=*"))
    one = obs.where("obs_date IS NOT NULL").limit(1).withColumn("realtime_start", F.lit("2030-01-01").cast("date"))
    assert jobs.merge_observations(one, store, "b1") and not jobs.merge_observations(one, store, "b1")
    assert len(glob.glob(f"{store}/current/data/*/_bucket=*")) == written + 1
    assert len(jobs.current_from_store(spark, store).inputFiles()) == read


def test_history_matches_result_sql(spark, scratch, root):
    assert_same(jobs.observations_history(spark, root), duck(root, feed.OBSERVATIONS_HISTORY_SQL))
    store, obs = _out(scratch), spark.read.parquet(f"{root}/observations.parquet")
    newest_first = F.col("loaded_at") > "2025-06-01"
    assert jobs.merge_history(obs.where(newest_first), store) and jobs.merge_history(obs.where(~newest_first), store)
    assert not jobs.merge_history(obs.where(newest_first), store)
    assert_same(jobs.history_from_store(spark, store), duck(root, feed.OBSERVATIONS_HISTORY_SQL))


def test_a_late_vintage_splits_a_stretch(spark, scratch):
    store = _out(scratch)

    def merge(*rows):
        jobs.merge_history(spark.createDataFrame([(1, "S", dt.date(2024, 1, 1), v, dt.date(2024, m, 1), dt.datetime(2024, m, 1)) for v, m in rows],
                                                 OBSERVATIONS_SCHEMA), store)
        return [(r.valid_from.month, str(r.valid_to), r.value) for r in jobs.history_from_store(spark, store).orderBy("valid_from").collect()]

    assert merge(("5", 1), (" 5 ", 3), (None, 7)) == [(1, "2024-06-30", "5"), (7, "9999-12-31", None)]
    assert merge(("5.0", 2), (None, 8)) == [(1, "2024-01-31", "5"), (2, "2024-02-29", "5.0"), (3, "2024-06-30", "5"), (7, "9999-12-31", None)]


def test_index_rerun_replaces_published_records(spark, scratch, small_root):
    out = _out(scratch)
    report = jobs.run_index_job(spark, small_root, out, batch_id="b1")
    assert report.count() == runs.index_job(spark, small_root).select("run_id").distinct().count()
    first = publish.published_index(spark, out).count()
    jobs.run_index_job(spark, small_root, out, batch_id="b1")
    jobs.run_index_job(spark, small_root, out)
    assert publish.published_index(spark, out).count() == first


def _stopped_at(monkeypatch, table):
    """Makes writing ``table`` fail once, as if the job had been stopped just before it."""
    write = publish.write_batch

    def failing(df, root, *args, **kwargs):
        if root.endswith(table):
            monkeypatch.setattr(publish, "write_batch", write)
            raise InterruptedError
        return write(df, root, *args, **kwargs)

    monkeypatch.setattr(publish, "write_batch", failing)


@pytest.mark.parametrize("batch_id", ["b1", None])
def test_interrupted_publishing_is_made_good(spark, scratch, small_root, monkeypatch, batch_id):
    expected = runs.current_snapshot(spark, small_root).count()
    records = runs.index_job(spark, small_root).count()
    for table, job in (("/runs", jobs.run_index_job), ("/versions", jobs.run_snapshot_job)):
        out = _out(scratch)
        _stopped_at(monkeypatch, table)
        if job is jobs.run_index_job or expected:
            with pytest.raises(InterruptedError):
                job(spark, small_root, out, batch_id=batch_id)
            job(spark, small_root, out, batch_id=batch_id)
        if job is jobs.run_index_job:
            assert publish.published_index(spark, out).count() <= records
            assert publish.published_index(spark, out).count() > 0
        elif expected:
            schema = runs.current_snapshot(spark, small_root).select("run_id", "meta", "data").schema
            assert publish.current_documents(spark, out, schema).count() == expected


def test_late_and_future_news_all_count(spark, scratch):
    """Made-up news records: one dated a year ahead arrives first."""
    base = _out(scratch)
    days = [dt.datetime(2026, 6, 1), dt.datetime(2025, 6, 1), dt.datetime(2025, 1, 1)]
    for i, day in enumerate(days):
        spark.createDataFrame([(i, 1, day, day, "a", "u", "ECON_A", 2.0, 1)], TONE_RECORDS_SCHEMA).write.parquet(f"{base}/in/{i}")
        live.tone_daily_stream(spark, f"{base}/in/*", f"{base}/out", f"{base}/checkpoint").awaitTermination()
    assert live.daily_tone_table(spark, f"{base}/out").count() == 3


def test_snapshot_versions_publish_once(spark, scratch, root):
    out = _out(scratch)
    result = jobs.run_snapshot_job(spark, root, out)
    passed = result.where("passed").count()
    jobs.run_snapshot_job(spark, root, out)
    published = read_table(spark, f"{out}/versions")
    assert (0 if published is None else published.count()) == passed
    schema = runs.current_snapshot(spark, root).select("run_id", "meta", "data").schema
    current = publish.current_documents(spark, out, schema)
    expected = runs.current_snapshot(spark, root)
    if passed:
        got = {r["panel_id"]: (r["run_id"], r["version"], r["data"]) for r in current.collect()}
        want = {r["panel_id"]: (r["run_id"], r["version"], r["data"]) for r in expected.collect()}
        assert got == want


def test_panel_records_round_trip(spark, scratch, small_root):
    from tidemark.plans import index
    out = _out(scratch)
    recs = index.to_records(spark, small_root)
    assert publish.write_panel_records(recs, out, "b1")
    assert not publish.write_panel_records(recs, out, "b1")
    back = publish.read_panel_records(spark, out)
    assert sorted((r["panel_id"], r["record"]) for r in back.collect()) == \
        sorted((r["panel_id"], r["record"]) for r in recs.collect())


def test_readers_see_the_last_run_of_each_day(spark, small_root):
    seen = jobs.index_records_published(spark, small_root)
    index_runs = spark.read.parquet(f"{small_root}/fetch_runs.parquet")
    rows = runs.index_job(spark, small_root).join(index_runs.select("run_id", "as_of", "started_at"), "run_id").toPandas()
    last = rows.sort_values(["started_at", "run_id"]).groupby(["panel_id", "as_of"])["run_id"].transform("last")
    expected = rows[rows["run_id"] == last]
    got = seen.toPandas()
    key = ["panel_id", "as_of", "date", "run_id"]
    assert sorted(map(tuple, got[key].values)) == sorted(map(tuple, expected[key].values))


def test_jobs_accept_response_files(spark, scratch, root):
    """A data root whose payloads are response files gives the same payloads, records and snapshots as the table."""
    files = _out(scratch)
    payloads = spark.read.parquet(f"{root}/payloads.parquet")
    odd = spark.createDataFrame([(-1, 1, 1, "A_b %+", dt.datetime(2024, 1, 1), 200, " \r\n{\"é\": 1}\n"),
                                 (-2, 1, 1, "A", dt.datetime(2024, 1, 1), 503, ""), (-3, 1, 1, "A", dt.datetime(2024, 1, 1), 503, None)],
                                payloads.schema)
    write_responses(payloads.union(odd), f"{files}/responses")
    back = landed_payloads(spark, files).select(payloads.columns)
    assert back.exceptAll(payloads.union(odd)).count() == 0 and back.count() == payloads.count() + 3
    for table in ("fetch_runs", "indicator_catalog"):
        spark.read.parquet(f"{root}/{table}.parquet").write.parquet(f"{files}/{table}.parquet")
    assert_same(runs.snapshot_job(spark, files), spark_rows(runs.snapshot_job(spark, root)))
    assert jobs.land(spark, files, _out(scratch)) == back.count()
