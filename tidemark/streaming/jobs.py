"""Streaming jobs: the vintage merge, daily tone, payload verdicts and the live index."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.params import as_date
from tidemark.operators import align as A
from tidemark.operators import payloads as P
from tidemark.operators.gates import gate_decisions
from tidemark.operators import stats as S
from tidemark.operators import tone as N
from tidemark.operators import vintages as V
from tidemark.plans.jobs import current_from_store, current_store, merge_observations
from tidemark.sinks.batches import new_batch_id, read_table, write_batch
from tidemark.sinks.keyed import KeyedTable
from tidemark.sources.catalog import Catalog
from tidemark.sources.tables import OBSERVATIONS_SCHEMA, PAYLOADS_SCHEMA, TONE_RECORDS_SCHEMA


def epoch_batch(epoch_id: int) -> str:
    """Batch id of a micro-batch: stable across restarts, textual as a partition value."""
    return f"e{epoch_id:012d}"


def _read(spark: SparkSession, source: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    w = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(mode)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


# -- vintage merge -------------------------------------------------------------

def observations_upsert_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                               max_files: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Merge arriving observation files into the current table, micro-batch by micro-batch.

    No row is dropped for lateness: revisions months after their period simply replace a value. A batch that is
    replayed after a stop changes nothing. Read the result with ``current_table``.
    """
    stream = _read(spark, source, OBSERVATIONS_SCHEMA, max_files)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_observations(batch, store, epoch_batch(epoch_id))

    return _start(stream, merge, checkpoint, available_now)


def current_table(spark: SparkSession, store: str) -> DataFrame | None:
    """The current table the merge stream maintains."""
    return current_from_store(spark, store)


# -- daily tone ----------------------------------------------------------------

def tone_daily_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                      max_files: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Keep the daily tone up to date as news records arrive; read it with ``daily_tone_table``.

    Each batch merges its economic records into a table bucketed by panel and day and writes the tone of the days it
    touched. However late a record comes, it counts: nothing depends on a watermark, so a record dated in the future
    cannot push others out.
    """
    stream = _read(spark, source, TONE_RECORDS_SCHEMA, max_files)
    by = ["panel_id", "date"]
    records, days = KeyedTable(spark, f"{out}/records", by), KeyedTable(spark, f"{out}/days", by)

    def once(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*by, "record_id").agg(F.max("tv").alias("tv"), F.max("vol").alias("vol"))

    def newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*by).agg(F.max_by(F.struct("tone", "records"), "seq").alias("d"), F.max("seq").alias("seq")).select(
            *by, "d.*", "seq")

    def update(batch: DataFrame, epoch_id: int) -> None:
        new = N.economic_records(batch).drop("source").persist()
        records.merge(new, once, epoch_batch(epoch_id))
        touched, held = new.select(*by).distinct(), records.read(new)
        if held is not None:
            tone = N.tone_of_records(held.join(touched, by, "left_semi"))
            days.merge(tone.withColumn("seq", F.lit(epoch_id).cast("bigint")), newest, epoch_batch(epoch_id))
        new.unpersist()

    return _start(stream, update, checkpoint, available_now)


def daily_tone_table(spark: SparkSession, out: str) -> DataFrame | None:
    """Volume-weighted tone and number of distinct economic records per panel and day."""
    days = KeyedTable(spark, f"{out}/days", ["panel_id", "date"]).read()
    return None if days is None else days.select("panel_id", "date", "tone", "records")


# -- payload verdicts ------------------------------------------------------------

def payload_verdicts_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                            max_files: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Verdicts of payloads as they land; failures also go to a quarantine.

    A verdict depends on its payload alone (no lookback), so the stream
    keeps no state beyond its source progress.
    """
    stream = _read(spark, source, PAYLOADS_SCHEMA, max_files)

    def judge(batch: DataFrame, epoch_id: int) -> None:
        judged = P.judge(P.payload_checks(batch), None).persist()
        write_batch(judged.select("payload_id", "run_id", "series_id", "verdict", "kept"),
                    f"{out}/verdicts", epoch_batch(epoch_id))
        write_batch(judged.where(F.col("verdict") != "ok")
                    .select("payload_id", "run_id", "panel_id", "series_id", "fetched_at", "status", "verdict"),
                    f"{out}/quarantine", epoch_batch(epoch_id))
        judged.unpersist()

    return _start(stream, judge, checkpoint, available_now)


def verdicts_table(spark: SparkSession, out: str) -> DataFrame | None:
    t = read_table(spark, f"{out}/verdicts")
    return None if t is None else t.drop("batch", "attempt")


# -- live gate -------------------------------------------------------------------

def snapshot_gate_stream(spark: SparkSession, source: str, runs: str, catalog: DataFrame, out: str, checkpoint: str,
                         wait: str = "5 MINUTES", late: str = "0 SECONDS", max_files: int | None = 1,
                         available_now: bool = True) -> StreamingQuery:
    """Decide each snapshot run as its payloads land; read the result with ``gate_table``.

    ``runs`` is the path of the runs table, which is read anew with every batch. The time is that of the newest payload
    so far, less ``late``, the delay with which payloads may land. A run is reported once, when that time is past its
    decision. While nothing lands at all no time passes here, so a scheduler calls ``close_due_runs`` now and then.
    """
    stream = _read(spark, source, PAYLOADS_SCHEMA, max_files)
    seen = _seen_payloads(spark, out)

    def once(rows: DataFrame) -> DataFrame:
        return rows.dropDuplicates(["payload_id"])

    def decide(batch: DataFrame, epoch_id: int) -> None:
        bid, table = epoch_batch(epoch_id), spark.read.parquet(runs)
        judged = P.judge(P.payload_checks(batch), P.run_windows(table))
        seen.merge(judged.select("run_id", "series_id", "payload_id", "fetched_at", "verdict"), once, bid)
        now = batch.agg(F.max("fetched_at") - F.expr(f"INTERVAL {late}")).first()[0]
        if now is not None:
            close_due_runs(spark, runs, catalog, out, now, wait, bid)

    return _start(stream, decide, checkpoint, available_now)


def _seen_payloads(spark: SparkSession, out: str) -> KeyedTable:
    return KeyedTable(spark, f"{out}/payloads", ["run_id"])


def close_due_runs(spark: SparkSession, runs: str, catalog: DataFrame, out: str, now: dt.datetime | None = None,
                   wait: str = "5 MINUTES", batch_id: str | None = None) -> None:
    """Report every snapshot run that is decided before ``now`` and was not reported yet; all of them without ``now``."""
    started = spark.read.parquet(runs).where(F.col("job") == "snapshot").select("run_id", "started_at")
    if now is not None:
        started = started.where(F.col("started_at") <= F.lit(now))
    reported = read_table(spark, f"{out}/decisions")
    if reported is not None:
        started = started.join(reported.select("run_id"), "run_id", "left_anti")
    payloads = _seen_payloads(spark, out).read(started)
    if payloads is None:
        payloads = spark.createDataFrame([], "run_id bigint, series_id string, payload_id bigint, fetched_at timestamp, verdict string")
    decided = gate_decisions(started, payloads, Catalog(catalog).snapshot_series, wait)
    if now is not None:
        decided = decided.where(F.col("decided_at") < F.lit(now))
    write_batch(decided, f"{out}/decisions", batch_id or new_batch_id())


def gate_table(spark: SparkSession, out: str) -> DataFrame | None:
    """The decisions reported so far, one row per run."""
    decisions = read_table(spark, f"{out}/decisions")
    return None if decisions is None else decisions.drop("batch", "attempt")


# -- live index ------------------------------------------------------------------

def index_refresh_stream(spark: SparkSession, obs_source: str, tone_source: str, catalog: DataFrame,
                         out: str, checkpoint: str, as_of: str | dt.date = "2026-06-30",
                         max_files: int | None = 1, available_now: bool = True,
                         batch_size: int | None = 30) -> StreamingQuery:
    """Keep every panel's composite index current as vintages and news arrive.

    Both feeds are read as one stream. Each epoch merges observations and economic news records into tables bucketed by
    panel, reads the buckets of the panels it touched, and restates those panels in full (scaling, components and the
    0-100 range all use the panel's whole window); untouched panels keep their rows. Read the result with
    ``published_index``.
    """
    cat = Catalog(catalog)
    series = [s.series_id for s in cat.index_series]
    features = cat.index_features
    tone_id = cat.tone_series_id
    end = as_date(as_of)
    obs = _read(spark, obs_source, OBSERVATIONS_SCHEMA, max_files).withColumn("kind", F.lit("obs"))
    tone = _read(spark, tone_source, TONE_RECORDS_SCHEMA, max_files).withColumn("kind", F.lit("tone"))
    both = obs.unionByName(tone, allowMissingColumns=True)
    values = current_store(spark, f"{out}/store", ["panel_id"])
    news = KeyedTable(spark, f"{out}/news", ["panel_id"])

    def once(records: DataFrame) -> DataFrame:
        return (records.groupBy("panel_id", "date", "record_id")
                .agg(F.max("source").alias("source"), F.max("tv").alias("tv"), F.max("vol").alias("vol")))

    def refresh(batch: DataFrame, epoch_id: int) -> None:
        bid = epoch_batch(epoch_id)
        batch = batch.persist()
        o = batch.where(F.col("kind") == "obs").select(*[c.split()[0] for c in OBSERVATIONS_SCHEMA.split(", ")])
        t = batch.where(F.col("kind") == "tone").select(*[c.split()[0] for c in TONE_RECORDS_SCHEMA.split(", ")])
        merge_observations(o, f"{out}/store", bid, by=["panel_id"])
        news.merge(N.economic_records(t), once, bid)
        touched = batch.select("panel_id").distinct()
        parts = []
        current, records = values.read(touched), news.read(touched)
        if current is not None:
            parts.append(A.feed_long(V.current_view(current.join(touched, "panel_id", "left_semi"))))
        if records is not None:
            parts.append(A.tone_long(N.tone_of_records(records.join(touched, "panel_id", "left_semi")), tone_id))
        if parts:
            long = A.window_rows(A.union_series(*parts), end)
            scored = S.composite_index(A.align_panel(long, series, end, windowed=False), features,
                                       batch_size=batch_size)
            write_batch(scored.select("panel_id", "date", "score", "pc1", "pc2",
                                      F.lit(epoch_id).cast("long").alias("seq")), f"{out}/index", bid)
        write_batch(touched.withColumn("seq", F.lit(epoch_id).cast("long")), f"{out}/touched", bid)
        batch.unpersist()

    return _start(both, refresh, checkpoint, available_now)


def published_index(spark: SparkSession, out: str) -> DataFrame | None:
    """The index readers see: per panel, the rows of the last epoch that restated it."""
    touched = read_table(spark, f"{out}/touched")
    rows = read_table(spark, f"{out}/index")
    if touched is None or rows is None:
        return None
    last = touched.groupBy("panel_id").agg(F.max("seq").alias("seq"))
    return rows.join(last, ["panel_id", "seq"]).select("panel_id", "date", "score", "pc1", "pc2")
