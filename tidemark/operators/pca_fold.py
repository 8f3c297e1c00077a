"""The incremental principal-component update, on batch summaries.

Each batch is summarised by its row count ``m``, column means ``u`` and
scatter ``S`` (sums of centred outer products). Keeping running count
``n``, mean ``mu`` and the retained rank-k scatter ``K``, one batch updates

    M = K + S + n*m/(n+m) * (mu - u)(mu - u)^T

and ``K`` becomes the top-k eigen-part of ``M``. This equals the stacked
singular-value update of Ross, Lim, Lin and Yang (IJCV 77, 2008): the result
depends on row order and batch size, and with a single batch it is exact
PCA. ``fold`` takes the summaries of one panel; ``score_panels`` goes from
the rows of many panels to their scores, all panels side by side.
"""

from __future__ import annotations

import numpy as np

SIGN_TIE = 1e-9


def sign_fix(v: np.ndarray) -> np.ndarray:
    """Flip ``v`` so its largest-magnitude entry is positive (ties to the first)."""
    a = np.abs(v)
    j = int(np.argmax(a >= a.max() - SIGN_TIE))
    return -v if v[j] < 0 else v


def fold(batches: list[tuple[int, np.ndarray, np.ndarray]], k: int):
    """Fold date-ordered batch summaries into a k-component model.

    Returns ``(n, mean, components, ratio)`` with components as rows, or
    ``None`` for a degenerate panel (fewer than 2 rows, a non-finite
    summary, or zero total variance).
    """
    if not batches:
        return None
    d = len(batches[0][1])
    if k > d:
        raise ValueError(f"cannot fit {k} components to {d} features")
    n = 0
    mu = np.zeros(d)
    K = np.zeros((d, d))
    total = 0.0
    lam = vec = None
    for m, u, S in batches:
        u = np.asarray(u, dtype=float)
        S = np.asarray(S, dtype=float)
        if m <= 0 or not (np.all(np.isfinite(u)) and np.all(np.isfinite(S))):
            return None
        diff = mu - u
        corr = (n * m / (n + m)) if n else 0.0
        M = K + S + corr * np.outer(diff, diff)
        total += float(np.trace(S)) + corr * float(diff @ diff)
        w, V = np.linalg.eigh(M)
        order = np.argsort(w)[::-1][:k]
        lam, vec = w[order], V[:, order]
        K = (vec * lam) @ vec.T
        mu = (n * mu + m * u) / (n + m)
        n += m
    if n < 2 or not total > 0:
        return None
    comps = [sign_fix(vec[:, i]) for i in range(k)]
    return n, mu, comps, lam / total


def fold_series(batches, k: int = 2):
    """Fold many panels at once: each element is one panel's array of batch summaries.

    Used as an Arrow-batched pandas UDF, so thousands of small panels share
    one Python call instead of paying a per-group round trip each. Returns
    the model fields as a DataFrame (n, mean, components, ratio).
    """
    import pandas as pd

    out = {"n": [], "mean": [], "components": [], "ratio": []}
    for panel in batches:
        rows = sorted(panel, key=lambda r: r["batch"])
        parsed = []
        for r in rows:
            u = np.array([np.nan if x is None else x for x in r["mean"]], dtype=float)
            s = np.array([[np.nan if x is None else x for x in row] for row in r["scatter"]], dtype=float)
            parsed.append((int(r["m"]), u, s))
        res = fold(parsed, k)
        out["n"].append(int(sum(r["m"] for r in rows)))
        if res is None:
            out["mean"].append(None)
            out["components"].append(None)
            out["ratio"].append(None)
        else:
            _, mu, comps, ratio = res
            out["mean"].append(mu.tolist())
            out["components"].append([c.tolist() for c in comps])
            out["ratio"].append(ratio.tolist())
    return pd.DataFrame(out)


def score_panels(x: np.ndarray, starts: np.ndarray, batch_size: int | None, k: int) -> np.ndarray:
    """Score, component scores and raw index of every row of many panels; NaN where there is none.

    The rows of ``x`` are in order of panel and date, and ``starts`` are the first rows of the panels.
    """
    d = x.shape[1]
    if k > d:
        raise ValueError(f"cannot fit {k} components to {d} features")
    n = np.diff(np.append(starts, len(x)))
    panel = np.repeat(np.arange(len(starts)), n)
    with np.errstate(all="ignore"):
        mean = np.add.reduceat(x, starts) / n[:, None]
        z = x - mean[panel]
        sd = np.sqrt(np.add.reduceat(z**2, starts) / n[:, None])
        constant = np.minimum.reduceat(x, starts) == np.maximum.reduceat(x, starts)
        good = (np.isfinite(mean) & np.isfinite(sd) & (constant | (sd > 0))).all(1) & (n > 1)
        z = np.where((constant | ~good[:, None])[panel], 0.0, z / sd[panel])

    row = np.arange(len(x)) - starts[panel]
    batch = np.zeros_like(row) if batch_size is None else np.minimum(
        row // batch_size, np.maximum((n - k) // batch_size, 0)[panel])
    first = np.flatnonzero((row == 0) | (np.diff(batch, prepend=0) != 0))
    m = np.diff(np.append(first, len(x)))
    u = np.add.reduceat(z, first) / m[:, None]
    off = z - np.repeat(u, m, 0)
    scatter = np.stack([np.add.reduceat(off * off[:, [i]], first) for i in range(d)], 1)

    mu, kept, total, seen = np.zeros((len(n), d)), np.zeros((len(n), d, d)), np.zeros(len(n)), np.zeros(len(n))
    values, vectors = np.zeros((len(n), k)), np.zeros((len(n), d, k))
    for b in range(batch.max() + 1):
        at = np.flatnonzero(batch[first] == b)
        p, size = panel[first[at]], m[at]
        diff, weight = mu[p] - u[at], seen[p] * size / (seen[p] + size)
        total[p] += np.trace(scatter[at], axis1=1, axis2=2) + weight * (diff**2).sum(1)
        w, v = np.linalg.eigh(kept[p] + scatter[at] + weight[:, None, None] * diff[:, :, None] * diff[:, None, :])
        w, v = w[:, ::-1][:, :k], v[:, :, ::-1][:, :, :k]
        values[p], vectors[p], kept[p] = w, v, (v * w[:, None, :]) @ v.transpose(0, 2, 1)
        mu[p] = (seen[p, None] * mu[p] + size[:, None] * u[at]) / (seen[p] + size)[:, None]
        seen[p] += size

    size = np.abs(vectors)
    largest = np.argmax(size >= size.max(1, keepdims=True) - SIGN_TIE, axis=1)[:, None, :]
    vectors = np.where(np.take_along_axis(vectors, largest, 1) < 0, -vectors, vectors)
    good &= total > 0
    ratio = values / np.where(good, total, 1.0)[:, None]
    pcs = np.einsum("ni,nik->nk", z - mu[panel], vectors[panel])
    raw = (pcs * ratio[panel]).sum(1)
    low, high = np.minimum.reduceat(raw, starts), np.maximum.reduceat(raw, starts)
    span = np.where(high > low, high - low, np.nan)
    score = 100 * (raw - low[panel]) / span[panel]
    return np.where(good[panel, None], np.column_stack([score, pcs, raw]), np.nan)


def score_sorted(batches, features: list[str], batch_size: int | None, k: int):
    """Arrow batches of rows in order of panel and date, with the panels' scores in place of the features.

    ``_row`` numbers a panel's rows from 1. Only the panels of one batch, and one that is not complete, are held.
    """
    import pyarrow as pa

    def scored(rows: pa.Table):
        x = np.column_stack([rows[f].to_numpy() for f in features]).astype(float)
        found = score_panels(x, np.flatnonzero(rows["_row"].to_numpy() == 1), batch_size, k)
        out = rows.drop_columns(["_row", *features])
        for name, c in zip(["score", *(f"pc{i + 1}" for i in range(k)), "raw"], found.T):
            out = out.append_column(name, pa.array(c, from_pandas=True))
        return out.combine_chunks().to_batches()

    waiting = []
    for batch in batches:
        starts = np.flatnonzero(batch["_row"].to_numpy() == 1)
        if len(starts):
            done = [*waiting, batch.slice(0, starts[-1])]
            if sum(b.num_rows for b in done):
                yield from scored(pa.Table.from_batches(done))
            waiting, batch = [], batch.slice(starts[-1])
        waiting.append(batch)
    if sum(b.num_rows for b in waiting):
        yield from scored(pa.Table.from_batches(waiting))
