"""Batch folders with completion markers: the building block of every sink.

Layout under a table root::

    root/data/batch=<id>/attempt=<uuid>/...    files of one write attempt
    root/_batches/batch=<id>/attempt=<uuid>/   one marker row, written after the data

A batch counts only once a marker exists, so a crash between the two
writes leaves an invisible attempt folder; the replay of the same batch id
writes a new attempt and never touches the old one. Nothing is deleted or
overwritten. Readers read ``root/data`` restricted to marked attempts, one
attempt per batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on whatever file system that is."""
    p, fs = _fs(spark, path)
    return fs.exists(p)


def new_batch_id() -> str:
    """A fresh batch id; the letter prefix keeps partition values textual."""
    return "b" + uuid.uuid4().hex


def is_committed(spark: SparkSession, root: str, batch_id: str) -> bool:
    """True when some attempt of ``batch_id`` has its marker."""
    p, fs = _fs(spark, f"{root}/_batches/batch={batch_id}/*/_SUCCESS")
    found = fs.globStatus(p)
    return found is not None and len(found) > 0


def write_batch(df: DataFrame, root: str, batch_id: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as batch ``batch_id`` of the table at ``root``; False if already committed."""
    spark = df.sparkSession
    if is_committed(spark, root, batch_id):
        return False
    attempt = "a" + uuid.uuid4().hex
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(f"{root}/data/batch={batch_id}/attempt={attempt}")
    marker = spark.createDataFrame([(batch_id, attempt)], "batch string, attempt string")
    marker.coalesce(1).write.mode("errorifexists").parquet(f"{root}/_batches/batch={batch_id}/attempt={attempt}")
    return True


def committed(spark: SparkSession, root: str) -> DataFrame | None:
    """One committed attempt per batch, or None when nothing was written yet."""
    if not exists(spark, f"{root}/_batches"):
        return None
    marks = spark.read.parquet(f"{root}/_batches").select(
        F.col("batch").cast("string").alias("batch"), F.col("attempt").cast("string").alias("attempt"))
    return marks.groupBy("batch").agg(F.min("attempt").alias("attempt"))


def read_table(spark: SparkSession, root: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    """All committed batches of the table at ``root`` (with ``batch`` and ``attempt``), or None."""
    marks = committed(spark, root)
    if marks is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    data = (reader.load(f"{root}/data")
            .withColumn("batch", F.col("batch").cast("string"))
            .withColumn("attempt", F.col("attempt").cast("string")))
    return data.join(marks, ["batch", "attempt"], "left_semi")
