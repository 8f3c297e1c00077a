"""Each row together with the row that follows it in order of an id, at any size and without a global window."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import slices

#: Where rows without an id stand: before all others.
_NO_ID = -2**63


def first_ids(rows: DataFrame, order: str) -> np.ndarray:
    """The smallest id of each of several ranges of about equally many rows, ascending.

    There are at most as many ranges as shuffle partitions. One number per range comes to the driver, as when Spark
    sorts a table.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = rows.select(F.coalesce(order, F.lit(_NO_ID)).cast("long").alias("id"))
    ranges = ids.repartitionByRange(parts, "id").withColumn("part", F.spark_partition_id())
    return np.array(sorted(r.first for r in ranges.groupBy("part").agg(F.min("id").alias("first")).collect()), np.int64)


def with_next(rows: DataFrame, order: str, *values: str, firsts: np.ndarray | None = None) -> DataFrame:
    """``order`` and ``values`` of each row, and as ``next_<value>`` those of the row with the next id.

    The first row follows the last, so a single row follows itself. Rows without an id come first; rows that share one
    are ordered by their values. Ids are integers, and unique but for a few: rows of one id meet in one task.

    Rows are dealt into ranges of ids. The first of a range also goes, as a guest, to the end of the range before, so
    neighbours always meet and every value is moved once. Where ``values`` are costly to compute, pass as ``firsts`` the
    ``first_ids`` of the same rows without them.
    """
    firsts = first_ids(rows, order) if firsts is None else firsts

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def places(ids: pa.Array) -> pa.Array:
        """A row's range, and for the first of a range also the range before; guests are odd numbers."""
        at = ids.to_numpy(zero_copy_only=False)
        part = np.searchsorted(firsts, at, "right") - 1
        guest = firsts[part] == at
        return pa.array([[2 * p, 2 * ((p - 1) % len(firsts)) + 1] if g else [2 * p]
                         for p, g in zip(part.tolist(), guest.tolist(), strict=True)], pa.list_(pa.int32()))

    dealt = (rows.select(order, *values, places(F.coalesce(order, F.lit(_NO_ID)).cast("long")).alias("__places"))
             .select(F.explode_outer("__places").alias("__place"), order, *values)
             .repartitionById(max(1, len(firsts)), F.expr("__place div 2").cast("int"))
             .sortWithinPartitions("__place", order, *values))
    own = dealt.schema.fields[1:]
    schema = T.StructType(own + [T.StructField(f"next_{f.name}", f.dataType) for f in own[1:]])

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in slices(batches):
            if held is not None:
                batch = pa.concat_batches([held, batch])
            # Guests stand last, and only the first of them follows a row of this range.
            n = min(int(np.count_nonzero(batch.column(0).to_numpy() % 2 == 0)), batch.num_rows - 1)
            after = batch.slice(1, n)
            yield pa.RecordBatch.from_arrays([*batch.slice(0, n).columns[1:], *after.columns[2:]], schema.names)
            held = batch.slice(batch.num_rows - 1)

    return dealt.mapInArrow(pair, schema)
