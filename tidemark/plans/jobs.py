"""Runnable jobs that publish: landing, the vintage merge, the index and the snapshot.

The query functions elsewhere return DataFrames; these jobs also write
their results through the sinks, so a rerun or a replayed batch never
publishes twice and a failed gate never touches published output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import payloads as P
from tidemark.operators import vintages as V
from tidemark.plans import index as I
from tidemark.plans import runs as R
from tidemark.session import checkpoint_root, scratch_path
from tidemark.sinks import publish as S
from tidemark.sinks.batches import new_batch_id, read_table, write_batch
from tidemark.sinks.keyed import KeyedTable
from tidemark.sinks.version_history import read_versions, store_versions
from tidemark.sources.responses import landed_payloads
from tidemark.sources.tables import Tables


def land(spark: SparkSession, root: str, out: str, batch_id: str | None = None) -> int:
    """Land the payloads at ``root`` into ``out``: records by series, rejects in quarantine.

    Payloads already landed (as records or in quarantine) are skipped, so a
    second run over the same payloads adds nothing. Returns the number of
    newly landed payloads.
    """
    pay = landed_payloads(spark, root)
    seen = [t.select("payload_id") for t in (read_table(spark, f"{out}/records"),
                                             read_table(spark, f"{out}/quarantine")) if t is not None]
    if seen:
        done = seen[0] if len(seen) == 1 else seen[0].unionByName(seen[1])
        pay = pay.join(done.distinct(), "payload_id", "left_anti")
    pay = pay.persist()
    n = pay.count()
    if n:
        S.land_payloads(P.landed_records(pay), P.quarantine(pay), out, batch_id or new_batch_id())
    pay.unpersist()
    return n


def landed_records(spark: SparkSession, out: str) -> DataFrame | None:
    t = read_table(spark, f"{out}/records")
    return None if t is None else t.drop("batch", "attempt")


def current_store(spark: SparkSession, store: str, by: list[str] | None = None) -> KeyedTable:
    """The persistent current table at ``store``, bucketed by its key or by the columns ``by``."""
    return KeyedTable(spark, f"{store}/current", by or V.KEY)


def merge_observations(obs: DataFrame, store: str, batch_id: str | None = None, by: list[str] | None = None) -> bool:
    """Merge a slice of the vintage feed into the current table at ``store``.

    Slices may come in any size and order. Only the buckets that a slice changes are written again, so merging the same
    slice twice writes nothing. Rows without obs_date go to a quarantine.
    """
    spark = obs.sparkSession
    changed = current_store(spark, store, by).merge(V.current_rows(obs), V.merge_current, batch_id)
    set_aside(V.undated(obs), store, batch_id)
    return changed


def set_aside(bad: DataFrame, store: str, batch_id: str | None) -> None:
    """Adds rows to the quarantine of ``store`` unless it holds the same ones."""
    known = read_table(bad.sparkSession, f"{store}/quarantine")
    if known is not None:
        bad = bad.subtract(known.select(bad.columns))
    if not bad.isEmpty():
        write_batch(bad, f"{store}/quarantine", batch_id or new_batch_id())


def current_from_store(spark: SparkSession, store: str) -> DataFrame | None:
    """The current table at ``store``, or None before the first merge."""
    rows = current_store(spark, store).read()
    return None if rows is None else V.current_view(rows)


def merge_history(obs: DataFrame, store: str, batch_id: str | None = None) -> bool:
    """Merge a slice of the vintage feed into the persistent history of values at ``store``.

    A late vintage may split a stretch of equal values, so the table keeps every vintage and marks those that open one.
    """
    table = KeyedTable(obs.sparkSession, f"{store}/history", V.KEY)
    changed = table.merge(V.dated_vintages(obs), V.dated_vintages, batch_id)
    set_aside(V.undated(obs), store, batch_id)
    return changed


def history_from_store(spark: SparkSession, store: str) -> DataFrame | None:
    """Which value was valid from when to when, or None before the first merge."""
    rows = KeyedTable(spark, f"{store}/history", V.KEY).read()
    return None if rows is None else V.value_history(rows)


def observations_history(spark: SparkSession, root: str, loads: int = 3) -> DataFrame:
    """The history of every observation's value, kept as a table that the feed is merged into load by load, as it arrives."""
    obs, store = Tables(spark, root).observations, scratch_path(spark, "history")
    arrival = F.unix_micros("loaded_at")
    cuts = obs.select(F.percentile_approx(arrival, [i / loads for i in range(1, loads)])).first()[0] or []
    load = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<bigint>"), lambda c: c < arrival))
    for i in range(len(cuts) + 1):
        merge_history(obs.where(load == i), store)
    return history_from_store(spark, store)


def run_index_job(spark: SparkSession, root: str, out: str, batch_size: int | None = I.BATCH,
                  batch_id: str | None = None) -> DataFrame:
    """Score every index run, publish its records and return each run's report line."""
    t = Tables(spark, root)
    checkpoint_root(spark)
    scored = R.index_runs_scored(spark, root, batch_size).checkpoint()
    runs = t.fetch_runs.where(F.col("job") == "index").select("run_id", "panel_id", "as_of", "started_at")
    S.publish_index_runs(I.records(scored, keys=("run_id",)), runs, out, batch_id or new_batch_id())
    report = I.report(I.latest_rows(scored, keys=("run_id", "panel_id")), keys=("run_id", "panel_id"))
    return report


def index_records_published(spark: SparkSession, root: str) -> DataFrame:
    """What readers see after every index run was published, and then published again.

    One row per panel, as_of and date. Of runs with the same panel and as_of the one started last counts, as a whole.
    """
    out = scratch_path(spark, "published")
    for _ in range(2):
        run_index_job(spark, root, out)
    record = F.from_json("record", "date BIGINT, score DOUBLE, pc1 DOUBLE, pc2 DOUBLE")
    day = F.date_add(F.lit("1970-01-01").cast("date"), (F.col("r.date") / 86_400_000).cast("int"))
    return (S.published_index(spark, out).withColumn("r", record)
            .select("panel_id", "as_of", day.alias("date"), "run_id", "r.score", "r.pc1", "r.pc2"))


def run_snapshot_job(spark: SparkSession, root: str, out: str, source: str = R.DEFAULT_SOURCE,
                     batch_id: str | None = None) -> DataFrame:
    """Gate every snapshot run, publish new versions of passing runs, return the job rows."""
    # One judged frame feeds the versions, the published documents and the
    # returned rows, so the payload bodies are parsed once.
    checkpoint_root(spark)
    judged = R.snapshot_judged(spark, root, source).checkpoint()
    judged = judged.join(R.versions(judged).select("run_id", "version"), "run_id")
    docs = judged.where("passed").select("run_id", "panel_id", "version", "meta", "data")
    S.publish_snapshots(docs, out, batch_id)
    return judged.select("run_id", "panel_id", "passed", "first_failure",
                         F.col("meta.updated").alias("updated"), "data")


def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """Every published snapshot version, rebuilt from a history that holds what each version changed."""
    store = scratch_path(spark, "versions")
    judged = R.snapshot_judged(spark, root).where("passed").checkpoint()
    store_versions(R.versions(judged, ("meta", "data")).select("run_id", "panel_id", "version", "meta", "data"), store)
    history = read_versions(spark, store)
    return judged.select("run_id", "panel_id", F.lit(0).alias("version"), "meta", "data") if history is None else history
