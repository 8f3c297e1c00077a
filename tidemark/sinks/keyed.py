"""A persistent table that small batches are merged into.

Rows are dealt into buckets by a hash of some of their columns. A merge reads and rewrites only the buckets its rows
fall into, and of those only the ones that it changes. Layout under the table's root::

    root/data/<uuid>/_bucket=<b>/...     what one merge wrote
    root/_versions/<number>-<batch>/     for every bucket the folder that holds it, written after the data

Readers follow the newest complete version, so they see a merge as a whole or not at all, and reading costs the same
however many merges came before. Nothing is overwritten or deleted. One job may write to a table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sinks.batches import _fs, new_batch_id


class KeyedTable:
    """The table at ``root``, bucketed by the columns ``by``.

    The number of ``buckets`` is fixed by the first merge; size them so that one holds some hundred megabytes.
    """

    def __init__(self, spark: SparkSession, root: str, by: list[str], buckets: int = 16):
        self.spark, self.root, self.by, self.buckets = spark, root.rstrip("/"), by, buckets

    def _versions(self) -> list[str]:
        """Names of all complete versions, oldest first."""
        path, fs = _fs(self.spark, f"{self.root}/_versions/*/_SUCCESS")
        return sorted(f.getPath().getParent().getName() for f in fs.globStatus(path) or [])

    def _folders(self) -> dict[int, str]:
        """Where the newest version keeps each bucket. One entry per bucket, so this is small."""
        versions = self._versions()
        if not versions:
            return {}
        rows = self.spark.read.parquet(f"{self.root}/_versions/{versions[-1]}").collect()
        self.buckets = rows[0]["buckets"]
        return {r["bucket"]: r["folder"] for r in rows if r["folder"]}

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.by), F.lit(self.buckets)).cast("int")

    def _read(self, folders: dict[int, str], buckets: list[int]) -> DataFrame | None:
        paths = [f"{self.root}/data/{folders[b]}/_bucket={b}" for b in sorted(buckets) if b in folders]
        return self.spark.read.parquet(*paths) if paths else None

    def _touched(self, rows: DataFrame) -> list[int]:
        return [r[0] for r in rows.select(self._bucket()).distinct().collect()]

    def read(self, keys: DataFrame | None = None) -> DataFrame | None:
        """The table as of its newest version, or None before the first merge.

        With ``keys``, a frame that has the columns ``by``, only buckets that can hold those keys are read.
        """
        folders = self._folders()
        return self._read(folders, list(folders) if keys is None else self._touched(keys))

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], batch_id: str | None = None) -> bool:
        """Merges ``rows``; False if that changes nothing or if ``batch_id`` was merged before.

        ``combine`` turns the old and new rows of a bucket, together, into the rows it should hold. It must keep their
        columns and must not depend on the order in which batches arrive.
        """
        versions = self._versions()
        if batch_id and any(v.endswith(f"-{batch_id}") for v in versions):
            return False
        folders, rows = self._folders(), rows.persist()
        old = self._read(folders, self._touched(rows))
        both = rows if old is None else rows.unionByName(old)
        merged = combine(both).select(rows.columns).withColumn("_bucket", self._bucket()).persist()

        def digests(df: DataFrame) -> set[tuple]:
            return {tuple(r) for r in df.groupBy(self._bucket()).agg(
                F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).collect()}

        changed = [d[0] for d in digests(merged) - (digests(old) if old is not None else set())]
        if changed:
            folder = uuid.uuid4().hex
            (merged.where(F.col("_bucket").isin(changed)).repartition("_bucket")
             .write.partitionBy("_bucket").parquet(f"{self.root}/data/{folder}"))
            folders |= dict.fromkeys(changed, folder)
        if changed or batch_id:  # a batch that changes nothing is remembered, too
            number = int(versions[-1].split("-")[0]) + 1 if versions else 0
            entries = [(b, folders.get(b), self.buckets) for b in range(self.buckets)]
            (self.spark.createDataFrame(entries, "bucket int, folder string, buckets int").coalesce(1)
             .write.parquet(f"{self.root}/_versions/{number:012d}-{batch_id or new_batch_id()}"))
        merged.unpersist()
        rows.unpersist()
        return bool(changed)
