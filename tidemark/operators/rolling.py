"""The composite index with a rolling window: each row is scored from the rows up to it.

A panel's moments (sums, and sums of products) are added up once. The moments of any batch of any window are then the
difference of two running sums, so no row is copied or read once per window, and all windows are folded side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import pca_fold
from tidemark.operators.stats import minmax_scale

cloudpickle.register_pickle_by_value(pca_fold)

#: Windows folded at a time.
ROOM = 4096


def _running(x: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2 and so on rows."""
    return np.concatenate([np.zeros((1, *x.shape[1:])), np.cumsum(x, 0)])


def window_scores(x: np.ndarray, window: int, batch_size: int, k: int = 2) -> np.ndarray:
    """Component scores and raw index of each row of ``x``, from its window alone; NaN where there is none."""
    n, d = x.shape
    out = np.full((n, k + 1), np.nan)
    if n < window:
        return out
    finite = np.isfinite(x).all(1)
    # Measured from the first row, values are small and their squares keep their digits.
    first = x[np.argmax(finite)] if finite.any() else np.zeros(d)
    x = np.where(finite[:, None], x - first, 0.0)
    sums, products = _running(x), _running(x[:, :, None] * x[:, None, :])
    changes = np.cumsum(np.vstack([np.zeros(d), x[1:] != x[:-1]]), 0)
    broken = _running((~finite).astype(float))
    cuts = [b * batch_size for b in range(max((window - k) // batch_size, 0) + 1)] + [window]
    for at in range(0, n - window + 1, ROOM):
        start = np.arange(at, min(at + ROOM, n - window + 1))
        last = start + window - 1
        mean = (sums[last + 1] - sums[start]) / window
        constant = changes[last] == changes[start]
        square = np.diagonal(products[last + 1] - products[start], axis1=1, axis2=2) / window - mean**2
        scale = np.where(constant, 0.0, 1 / np.sqrt(np.where(constant, 1.0, np.maximum(square, 1e-300))))
        kept, mu, total, seen = np.zeros((len(start), d, d)), np.zeros((len(start), d)), np.zeros(len(start)), 0
        for a, b in zip(cuts, cuts[1:]):
            m = b - a
            u = (sums[start + b] - sums[start + a]) / m
            scatter = products[start + b] - products[start + a] - m * u[:, :, None] * u[:, None, :]
            scatter = scatter * scale[:, :, None] * scale[:, None, :]
            u = (u - mean) * scale
            off, weight = mu - u, seen * m / (seen + m)
            total += np.trace(scatter, axis1=1, axis2=2) + weight * (off**2).sum(1)
            values, vectors = np.linalg.eigh(kept + scatter + weight * off[:, :, None] * off[:, None, :])
            values, vectors = values[:, ::-1][:, :k], vectors[:, :, ::-1][:, :, :k]
            kept = (vectors * values[:, None, :]) @ vectors.transpose(0, 2, 1)
            mu, seen = (seen * mu + m * u) / (seen + m), seen + m
        for i in range(k):
            vectors[:, :, i] = [pca_fold.sign_fix(v) for v in vectors[:, :, i]]
        scores = (((x[last] - mean) * scale - mu)[:, None, :] @ vectors)[:, 0]
        good = (broken[last + 1] == broken[start]) & ~constant.all(1)
        ratio = values / np.where(good, total, 1.0)[:, None]
        out[last] = np.where(good[:, None], np.column_stack([scores, (scores * ratio).sum(1)]), np.nan)
    return out


def rolling_index(panel: DataFrame, features: Sequence[str], window: int = 252, batch_size: int = 30) -> DataFrame:
    """Scores every row of ``panel(panel_id, date, ...)`` from the ``window`` rows that end with it.

    ``pc1`` and ``pc2`` never change when later rows arrive; ``score`` puts the panel's raw values on a scale from 0 to
    100. All are NULL for the first rows and where the window has no variance or an infinite value. One task scores a
    panel, which its calendar bounds.
    """
    if window < batch_size or batch_size < 2:
        raise ValueError("a window must hold a batch, and a batch two rows")
    features = list(features)

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        found = window_scores(rows[features].to_numpy(float), window, batch_size)
        return rows[["panel_id", "date"]].assign(pc1=found[:, 0], pc2=found[:, 1], raw=found[:, 2])

    scored = panel.select("panel_id", "date", *features).groupBy("panel_id").applyInPandas(
        score, "panel_id bigint, date date, pc1 double, pc2 double, raw double")
    known = {c: F.nanvl(c, F.lit(None).cast("double")) for c in ("pc1", "pc2", "raw")}
    return minmax_scale(scored.withColumns(known)).select("panel_id", "date", "score", "pc1", "pc2")
