"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import checkpoint_root

#: The words of a text, as a Java regular expression.
WORD = r"[^\x20\x09-\x0D]+"

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def checkpoint(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared checkpoint folder, so that lost executors cost nothing."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def texts(table: pa.Table | pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a string column; NULL gives an empty text.

    ``bytes.split`` and ``bytes.lower`` know ASCII only, which is just how this package defines words.
    """
    return [x or b"" for x in table.column(column).cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches: what a task makes of each batch then takes little memory."""
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * _MIX[0]
    h = (h ^ (h >> np.uint64(27))) * _MIX[1]
    return h ^ (h >> np.uint64(31))


def run_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` 64-bit values from each position on. Where fewer are left it means nothing.

    Hashes of runs of 1, 2, 4 and so on values are put together, so the work grows with the logarithm of ``size``.
    """
    def joined(left: np.ndarray, factor: int, right: np.ndarray, by: int) -> np.ndarray:
        out = left * np.uint64(factor)
        out[:max(0, len(out) - by)] += right[by:]
        return out

    out, done, power, width, factor = None, 0, values, 1, 0x9E3779B97F4A7C15
    while width <= size:
        if size & width:
            out = power if out is None else joined(out, factor, power, done)
            done += width
        power, factor, width = joined(power, factor, power, width), factor * factor % 2**64, width * 2
    return mix(out)


def with_columns(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    """``schema`` without the names of ``fields``, then ``fields``."""
    new = {f.name.lower() for f in fields}
    return T.StructType([f for f in schema.fields if f.name.lower() not in new] + list(fields))


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns that an operator is about to add, whatever their letter case."""
    drop = {n.lower() for n in names}
    return df.select([f"`{c}`" for c in df.columns if c.lower() not in drop])


def whole_runs(batches: Iterator[pa.RecordBatch], key) -> Iterator[dict[str, np.ndarray]]:
    """Regroup sorted batches so that no run of equal ``key(columns)`` is cut between two of them."""
    held: list[dict[str, np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names}
        k = key(cols)
        cut = int(np.searchsorted(k, k[-1]))
        if cut or (held and key(held[-1])[-1] != k[0]):
            yield _joined([*held, {n: c[:cut] for n, c in cols.items()}])
            held = []
        held.append({n: c[cut:] for n, c in cols.items()})
    if held:
        yield _joined(held)


def _joined(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {n: np.concatenate([p[n] for p in parts]) for n in parts[0]}


def in_parts(df: DataFrame, *order: str) -> DataFrame:
    """``df`` cut into ranges of the ``order`` columns, numbered in ``part``, and kept in the checkpoint folder.

    The part is stored with each row, so a range that is read again is the same one.
    """
    return checkpoint(df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))


def running_totals(parts: DataFrame, group: str, order: list[str], **columns: Column) -> DataFrame:
    """Running totals of ``columns`` over each ``group`` in ``order``, the row itself included.

    ``parts`` comes from ``in_parts`` by group and order. Each part adds up its own rows; the few totals of the parts
    then say where each begins. So a group that holds most rows is spread over as many tasks as any. Each total ``x``
    comes with ``x_all``, the total of the whole group. ``group`` must not be NULL; a struct of a column may hold one.
    """
    inside = Window.partitionBy(group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("g").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("g")
    starts = (parts.groupBy(F.col(group).alias("g"), F.col("part").alias("p"))
              .agg(*(F.sum(c).alias(n) for n, c in columns.items()))
              .select("g", "p", *(F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"{n}_before") for n in columns),
                      *(F.sum(n).over(whole).alias(f"{n}_all") for n in columns)))
    kept = [c for c in parts.columns if c not in columns]
    return (parts.select(*kept, *(F.sum(c).over(inside).alias(n) for n, c in columns.items()))
            .join(starts, (F.col(group) == F.col("g")) & (F.col("part") == F.col("p")))
            .select(*kept, *((F.col(n) + F.col(f"{n}_before")).alias(n) for n in columns),
                    *(f"{n}_all" for n in columns)))
