"""Principal components of very many columns, and of long columns of vectors.

With more columns than rows, everything the fit needs from the columns is in the products of rows with each other. Each
task adds up the products of its own columns as one matrix, and the matrices of all tasks are added up in two steps. So
neither the plan nor the driver's share grows with the number of columns: they depend on the number of rows alone, here
the days of a year. Vectors with few entries and many rows go the other way round, by the products of their entries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sums that come to the driver at most.
SUMS = 32


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return flat.to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def summed_products(rows: DataFrame, column: str, width: int, complete: Callable[[np.ndarray], np.ndarray] = lambda x: x) -> np.ndarray:
    """The sum of ``v * v^T`` over all arrays ``v`` of ``width`` numbers in ``column``; ``complete`` may add entries."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for b in batches:
            if b.num_rows:
                x = complete(_matrix(b.column(0), width))
                total = total + x.T @ x
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId() % SUMS], "total": [total.tobytes()]})

    def join(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py()) for x in table["total"])
        return pa.table({"part": table["part"][:1], "total": pa.array([total.tobytes()], pa.binary())})

    kind = "part bigint, total binary"
    found = [np.frombuffer(r.total) for r in rows.select(column).mapInArrow(add, kind).groupBy("part").applyInArrow(join, kind).collect()]
    size = complete(np.zeros((1, width))).shape[1]
    return sum(found, np.zeros(size * size)).reshape(size, size)


def fold_rows(products: np.ndarray, batch_size: int | None = 30, k: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """The incremental fit from the products of all rows with each other.

    Components are held as combinations of rows. Returns those, the scores of all rows and the explained-variance ratios,
    or None without any variance.
    """
    n = len(products)
    step = batch_size or n
    cuts = [b * step for b in range(max((n - k) // step, 0) + 1)] + [n]
    kept, mean, total, seen, values = np.zeros((k, n)), np.zeros(n), 0.0, 0, np.zeros(k)
    for a, b in zip(cuts, cuts[1:]):
        m, of_batch = b - a, np.zeros(n)
        of_batch[a:b] = 1 / m
        new = np.vstack([np.eye(n)[a:b] - of_batch, np.sqrt(seen * m / (seen + m)) * (mean - of_batch)])
        rows = np.vstack([np.sqrt(values)[:, None] * kept, new])
        square = rows @ products @ rows.T
        total += np.trace(square[k:, k:])
        found, vectors = np.linalg.eigh(square)
        values, vectors = np.maximum(found[::-1][:k], 0), vectors[:, ::-1][:, :k]
        clear = values > 1e-12 * max(total, 1e-300)  # else there is no such component, and nothing scores on it
        kept = np.where(clear[:, None], vectors.T @ rows / np.sqrt(np.where(clear, values, 1.0))[:, None], 0.0)
        mean, seen = (seen * mean + m * of_batch) / (seen + m), seen + m
    if n < 2 or not total > 1e-9:
        return None
    return kept, (np.eye(n) - mean) @ products @ kept.T, values / total


def standardized_columns(series: DataFrame, days: int) -> DataFrame:
    """``series(key, points)`` as ``(key, z)``: each series on ``days`` consecutive days, scaled to mean 0 and deviation 1.

    ``points`` are ``(day, value)`` with days counted from 0, in order; a value is carried until the next. Series without
    a value on day 0 or with an infinite one are left out, and constant ones give zeros.
    """
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys, out = [], []
            for i, points in enumerate(b.column("points")):
                day = points.values.field("day").to_numpy(zero_copy_only=False)
                value = points.values.field("value").to_numpy(zero_copy_only=False)
                if not len(day) or day[0] or not np.isfinite(value).all():
                    continue
                x = np.repeat(value, np.diff(day, append=days))
                keys.append(i)
                out.append(np.zeros(days) if x.min() == x.max() else (x - x.mean()) / x.std())
            yield pa.RecordBatch.from_arrays([b.column("key").take(pa.array(keys, pa.int64())), pa.array(
                out, pa.list_(pa.float64()))], ["key", "z"])

    return series.select("key", "points").mapInArrow(scale, f"key {series.schema['key'].dataType.simpleString()}, z array<double>")


def loading_signs(columns: DataFrame, combinations: np.ndarray) -> np.ndarray:
    """For each component 1 or -1, so that its largest loading becomes positive; of nearly equal ones the first key counts."""
    k = len(combinations)

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = _matrix(b.column("z"), combinations.shape[1]) @ combinations.T
            yield pa.RecordBatch.from_arrays([b.column("key"), *(pa.array(found[:, i]) for i in range(k))],
                                             ["key", *(f"l{i}" for i in range(k))])

    loads = columns.mapInArrow(load, f"key {columns.schema['key'].dataType.simpleString()}, " + ", ".join(f"l{i} double" for i in range(k)))
    top = loads.agg(*(F.max(F.abs(f"l{i}")) for i in range(k))).first()
    first = loads.agg(*(F.min_by(f"l{i}", F.when(F.abs(f"l{i}") >= top[i] - 1e-9, F.col("key"))) for i in range(k))).first()
    return np.array([-1.0 if x < 0 else 1.0 for x in first])


def vector_components(rows: DataFrame, column: str, width: int, k: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, the ``k`` first components and their explained-variance ratios of a column of vectors; NULLs are skipped."""
    def with_one(x: np.ndarray) -> np.ndarray:
        return np.hstack([np.ones((len(x), 1)), x])

    sums = summed_products(rows.where(F.size(column) == width), column, width, with_one)
    n, mean = sums[0, 0], sums[0, 1:] / max(sums[0, 0], 1)
    values, vectors = np.linalg.eigh(sums[1:, 1:] - n * np.outer(mean, mean))
    signed = np.array([v * np.sign(v[np.argmax(np.abs(v) >= np.abs(v).max() - 1e-9)]) for v in vectors.T[::-1][:k]])
    return mean, signed, values[::-1][:k] / values.sum()
