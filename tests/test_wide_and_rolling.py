"""Rolling windows and fits over very many columns, against separate fits in NumPy."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators import rolling
from tidemark.operators import wide as W
from tidemark.plans import index, panel
from tests import pca_brute_force as R
from tests.compare import duck, spark_rows

FEATS = ["sprd_10_2", "repo_on", "cb_assets", "jobless_init", "tone_econ"]


def test_every_window_equals_a_fit_of_its_own(spark, root):
    rows = duck(root, panel.COMPLETE_CASES_SQL).sort_values(["panel_id", "date"])
    found = spark_rows(index.rolling_window_index(spark, root)).sort_values(["panel_id", "date"])
    assert len(found) == len(rows)
    for pid, g in rows.groupby("panel_id"):
        mine, x = found[found.panel_id == pid], g[FEATS].to_numpy(float)
        pcs = mine[["pc1", "pc2"]].to_numpy(float)
        assert np.isnan(pcs[:251]).all()
        raw = np.full(len(x), np.nan)
        for last in range(251, len(x)):
            _, each, _, ratio = R.composite(x[last - 251:last + 1], 2, 30)
            if ratio is not None:
                assert np.allclose(pcs[last], each[-1], atol=1e-6), (pid, last)
                raw[last] = each[-1] @ ratio
        if np.isfinite(raw).any():
            score = 100 * (raw - np.nanmin(raw)) / (np.nanmax(raw) - np.nanmin(raw))
            assert np.allclose(mine["score"].to_numpy(float), score, atol=1e-5, equal_nan=True)


def test_windows_with_constant_and_infinite_values():
    """Made-up rows: a constant stretch, a constant column, and an infinite value that only its own windows notice."""
    rng = np.random.default_rng(0)
    x = np.column_stack([1e9 + rng.normal(size=90), np.full(90, 3.0), rng.normal(size=90)])
    x[10:25, 0] = 1e9
    x[40, 2] = np.inf
    found = rolling.window_scores(x, 12, 5)
    for last in range(11, 90):
        _, pcs, _, ratio = R.composite(x[last - 11:last + 1], 2, 5)
        expected = np.full(3, np.nan) if ratio is None else np.append(pcs[-1], pcs[-1] @ ratio)
        assert np.allclose(found[last], expected, atol=1e-5, equal_nan=True), last
    assert np.isnan(found[:11]).all() and np.isnan(rolling.window_scores(np.ones((20, 2)), 12, 5)).all()


def _columns(root, days=365):
    end = dt.date(2026, 6, 30)
    first = end - dt.timedelta(days=days - 1)
    long = duck(root, panel.UNION_SERIES_SQL)
    order, out = {f.upper(): i for i, f in enumerate(FEATS)}, {}
    long["date"] = long["date"].dt.date
    for (p, s), g in long[long.series_id.isin(order) & (long.date <= end)].groupby(["panel_id", "series_id"]):
        by_day = g.groupby("date")["value"].max().sort_index()
        x = [by_day[by_day.index <= first + dt.timedelta(days=i)] for i in range(days)]
        if len(x[0]) and np.isfinite(values := np.array([v.iloc[-1] for v in x])).all():
            out[p, order[s]] = values
    return np.array([out[k] for k in sorted(out)]).T


def test_global_index_equals_a_fit_of_all_columns(spark, root):
    x = _columns(root)
    score, pcs, _, _ = R.composite(x, 2, 30)
    found = spark_rows(index.global_index(spark, root)).sort_values("date")
    assert set(found["features"]) == {x.shape[1]} and len(found) == 365
    assert np.allclose(found[["pc1", "pc2"]].to_numpy(float), pcs, atol=1e-6)
    assert np.allclose(found["score"].to_numpy(float), score, atol=1e-6)


@pytest.mark.parametrize("size", [None, 30, 4])
def test_rows_and_columns_give_the_same_fit(size):
    x = np.random.default_rng(1).normal(size=(50, 400))
    kept, scores, ratio = W.fold_rows(x @ x.T, size)
    comps, expected, mean = R.incremental_pca(x, 2, size)
    signs = np.sign((x.T @ kept.T * comps.T).sum(0))
    assert np.allclose(ratio, expected) and np.allclose(scores * signs, (x - mean) @ comps.T)
    assert W.fold_rows(np.zeros((50, 50))) is None


def test_components_of_vectors_equal_numpy(spark, root):
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    mean, comps, ratio = W.vector_components(rows.repartition(7), "embedding", 64)
    x = np.array([r.embedding for r in rows.where(F.size("embedding") == 64).collect()], float)
    expected, share, center = R.incremental_pca(x, 2, None)
    assert np.allclose(mean, center) and np.allclose(ratio, share) and np.allclose(comps, expected, atol=1e-6)
