"""A brute-force incremental PCA in the stacked singular-value form.

Written independently of the library's scatter fold: each batch stacks the
retained components (scaled by their singular values), the centred batch
rows and a mean-correction row, and takes an SVD of that matrix.
"""

from __future__ import annotations

import numpy as np


def batches(n: int, size: int | None, k: int) -> list[slice]:
    if size is None:
        return [slice(0, n)]
    cuts = list(range(0, n, size))
    out = [slice(s, min(s + size, n)) for s in cuts]
    if len(out) > 1 and out[-1].stop - out[-1].start < k:
        last = out.pop()
        out[-1] = slice(out[-1].start, last.stop)
    return out


def incremental_pca(X: np.ndarray, k: int = 2, size: int | None = 30):
    n_seen, mean, var_sum = 0, None, None
    comps = sing = None
    for sl in batches(len(X), size, k):
        B = X[sl]
        m = len(B)
        bmean = B.mean(axis=0)
        if n_seen == 0:
            mean = bmean
            stacked = B - bmean
            total_ss = ((B - bmean) ** 2).sum(axis=0)
        else:
            tot = n_seen + m
            corr = np.sqrt(n_seen * m / tot) * (mean - bmean)
            stacked = np.vstack([sing[:, None] * comps, B - bmean, corr])
            total_ss = var_sum + ((B - bmean) ** 2).sum(axis=0) + n_seen * m / tot * (mean - bmean) ** 2
            mean = (n_seen * mean + m * bmean) / tot
        _, s, vt = np.linalg.svd(stacked, full_matrices=False)
        comps, sing = vt[:k], s[:k]
        var_sum = total_ss
        n_seen += m
    fixed = []
    for v in comps:
        a = np.abs(v)
        j = int(np.argmax(a >= a.max() - 1e-9))
        fixed.append(-v if v[j] < 0 else v)
    return np.array(fixed), sing ** 2 / var_sum.sum(), mean


def composite(X: np.ndarray, k: int = 2, size: int | None = 30):
    """Scores, pc1 and pc2 of one panel's aligned rows (date order); NaN when degenerate."""
    if len(X) < 2 or not np.isfinite(X).all():
        nan = np.full(len(X), np.nan)
        return nan, np.column_stack([nan, nan]), None, None
    mu, sd = X.mean(axis=0), X.std(axis=0)
    const = X.min(axis=0) == X.max(axis=0)
    Z = np.where(const, 0.0, (X - mu) / np.where(const, 1.0, sd))
    comps, ratio, mean = incremental_pca(Z, k, size)
    pcs = (Z - mean) @ comps.T
    raw = pcs @ ratio
    lo, hi = raw.min(), raw.max()
    score = 100 * (raw - lo) / (hi - lo) if hi != lo else np.full(len(raw), np.nan)
    return score, pcs, comps, ratio
