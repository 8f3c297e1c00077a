"""Publishing index records, snapshot versions and landed payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sinks.batches import new_batch_id, read_table, write_batch


def write_panel_records(records: DataFrame, root: str, batch_id: str | None = None) -> bool:
    """Write index records as JSON lines, one folder per panel (``panel_id=<id>``).

    ``records`` holds ``panel_id`` and ``record`` (see ``plans.index.records``).
    Returns False when the batch was already committed.
    """
    return write_batch(records.select("panel_id", "record"), root, batch_id or new_batch_id(),
                       fmt="text", partition_by=["panel_id"])


def read_panel_records(spark: SparkSession, root: str) -> DataFrame | None:
    """Records written by ``write_panel_records``, as ``panel_id`` and ``record``."""
    t = read_table(spark, root, fmt="text")
    return None if t is None else t.select("panel_id", F.col("value").alias("record"))


def publish_index_runs(records: DataFrame, runs: DataFrame, root: str, batch_id: str | None = None) -> bool:
    """Write each run's JSON-lines records into its own folder (``run_id=<id>``).

    ``records`` holds ``run_id`` and ``record``; ``runs`` holds ``run_id``,
    ``panel_id``, ``as_of`` and ``started_at`` and becomes the run index
    readers use to find, per panel and as_of, the run that replaces earlier
    ones. Returns False when the batch was already committed.
    """
    batch_id = batch_id or new_batch_id()
    wrote = write_batch(records.select("run_id", "record"), f"{root}/records", batch_id, fmt="text",
                        partition_by=["run_id"])
    # Each write happens once per batch, so a retry after a stop between them adds only what is missing.
    return write_batch(runs.join(records.select("run_id").distinct(), "run_id", "left_semi")
                       .select("run_id", "panel_id", "as_of", "started_at"), f"{root}/runs", batch_id) or wrote


def published_index(spark: SparkSession, root: str) -> DataFrame | None:
    """Published records readers should see: per panel and as_of, the latest run's records.

    A run published again has its records in several batches, of which one counts.
    """
    runs = read_table(spark, f"{root}/runs")
    recs = read_table(spark, f"{root}/records", fmt="text")
    if runs is None or recs is None:
        return None
    latest = (runs.groupBy("panel_id", "as_of")
              .agg(F.max(F.struct("started_at", "run_id", "batch")).alias("r"))
              .select("panel_id", "as_of", "r.run_id", "r.batch"))
    return (recs.withColumnRenamed("value", "record")
            .join(latest, ["run_id", "batch"])
            .select("panel_id", "as_of", "run_id", "record"))


def publish_snapshots(docs: DataFrame, root: str, batch_id: str | None = None) -> int:
    """Write passing runs' documents, each into a new ``panel_id=/version=`` folder.

    ``docs`` holds ``run_id``, ``panel_id``, ``version``, ``meta`` and
    ``data`` for passed runs only. Runs already published are skipped, so
    rerunning adds no second version; failed runs never reach this call,
    so the previous version stays current. Returns the number of new
    versions (a count over the new documents only).
    """
    spark = docs.sparkSession
    index = read_table(spark, f"{root}/versions")
    new = docs if index is None else docs.join(index.select("run_id"), "run_id", "left_anti")
    new = new.persist()
    n = new.count()
    if n:
        batch_id = batch_id or new_batch_id()
        write_batch(new.select("panel_id", "version", "run_id", "meta", "data"), f"{root}/documents", batch_id,
                    fmt="json", partition_by=["panel_id", "version"])
        write_batch(new.select("run_id", "panel_id", "version"), f"{root}/versions", batch_id)
    new.unpersist()
    return n


def current_documents(spark: SparkSession, root: str, schema) -> DataFrame | None:
    """Per panel, the newest complete version's document."""
    index = read_table(spark, f"{root}/versions")
    if index is None:
        return None
    # The index names the batch that holds a version's document; what an interrupted write left is not seen.
    newest = (index.groupBy("panel_id").agg(F.max(F.struct("version", "batch")).alias("v"))
              .select("panel_id", "v.version", "v.batch"))
    docs = read_table(spark, f"{root}/documents", schema=schema, fmt="json")
    return docs.join(newest, ["panel_id", "version", "batch"]).drop("batch", "attempt")


def land_payloads(records: DataFrame, rejected: DataFrame, root: str, batch_id: str) -> bool:
    """Write landed records partitioned by series and their quarantine, once per batch id."""
    wrote = write_batch(records, f"{root}/records", batch_id, partition_by=["series_id"])
    return write_batch(rejected, f"{root}/quarantine", batch_id) or wrote

