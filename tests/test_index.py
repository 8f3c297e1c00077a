"""The composite index: hand-sized fixtures, a brute-force check and SQL statistics."""

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.operators import pca_fold
from tidemark.operators import stats as S
from tidemark.plans import index, panel
from tests import pca_brute_force as R
from tests.compare import assert_same, duck, spark_rows

SEVEN = [(1, 2, 5), (2, 1, 3), (3, 5, 6), (4, 3, 1), (5, 8, 2), (6, 6, 7), (7, 9, 4)]


def _seven(spark, panels=(1,)):
    rows = [(p, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(a), float(b), float(c))
            for p in panels for i, (a, b, c) in enumerate(SEVEN)]
    return spark.createDataFrame(rows, "panel_id long, date date, a double, b double, c double")


@pytest.mark.parametrize("size,expected", [
    (30, [14.446778, 0, 58.102115, 12.752328, 60.774376, 97.390738, 100]),
    (None, [14.446778, 0, 58.102115, 12.752328, 60.774376, 97.390738, 100]),
    (4, [14.450156, 0, 58.102144, 12.756329, 60.791135, 97.371312, 100]),
])
def test_seven_row_scores(spark, size, expected):
    out = S.composite_index(_seven(spark), ["a", "b", "c"], batch_size=size).orderBy("date").collect()
    assert [round(r["score"], 5) for r in out] == pytest.approx(expected, abs=1e-5)


def test_seven_row_model(spark):
    z, model = S.fit_model(_seven(spark), ["a", "b", "c"], batch_size=30)
    m = model.collect()[0]
    assert np.allclose(m["components"][0], [0.700684, 0.704879, 0.110396], atol=1e-6)
    assert np.allclose(m["components"][1], [-0.116375, -0.039745, 0.992410], atol=1e-6)
    assert np.allclose(m["ratio"], [0.626116, 0.330575], atol=1e-6)
    comps = np.array(m["components"])
    assert np.allclose(comps @ comps.T, np.eye(2), atol=1e-9)


def test_keyed_run_equals_separate_runs(spark):
    many = S.composite_index(_seven(spark, panels=(1, 2, 3)), ["a", "b", "c"], batch_size=4)
    one = S.composite_index(_seven(spark), ["a", "b", "c"], batch_size=4)
    a = {(r["date"], r["panel_id"]): r["score"] for r in many.collect()}
    for r in one.collect():
        for p in (1, 2, 3):
            assert a[(r["date"], p)] == pytest.approx(r["score"], abs=1e-9)


def test_panels_are_scored_as_they_stream_by():
    """Made-up panels, longer and shorter than a batch: no task holds more than a batch and one panel."""
    rng, lengths, read, given = np.random.default_rng(3), [70, 1, 33, 250, 2, 90] * 20, 0, 0
    panels = [rng.normal(size=(n, 3)) for n in lengths]
    rows = pa.table({"panel_id": np.repeat(np.arange(len(lengths)), lengths), **dict(zip("abc", np.vstack(panels).T)),
                     "_row": np.concatenate([np.arange(n) + 1 for n in lengths])})

    def batches():
        nonlocal read
        for b in rows.to_batches(100):
            assert read - given <= 100 + max(lengths)
            read += b.num_rows
            yield b

    found = []
    for out in pca_fold.score_sorted(batches(), ["a", "b", "c"], 30, 2):
        given += out.num_rows
        found.append(out)
    found = pa.Table.from_batches(found).to_pandas()
    assert list(found["panel_id"]) == rows["panel_id"].to_pylist()
    for i, x in enumerate(panels):
        mine = found.loc[found["panel_id"] == i, ["score", "pc1", "pc2"]].to_numpy()
        score, pcs, _, ratio = R.composite(x, 2, 30)
        assert np.isnan(mine).all() if ratio is None else np.allclose(mine, np.column_stack([score, pcs]), atol=1e-6), i


def test_degenerate_panels_get_null_scores(spark):
    rows = [(1, dt.date(2024, 1, 1), 1.0, 2.0), (2, dt.date(2024, 1, 1), 1.0, 1.0), (2, dt.date(2024, 1, 2), 1.0, 1.0),
            (3, dt.date(2024, 1, 1), float("inf"), 1.0), (3, dt.date(2024, 1, 2), 2.0, 3.0)]
    df = spark.createDataFrame(rows, "panel_id long, date date, a double, b double")
    out = S.composite_index(df, ["a", "b"], batch_size=30).collect()
    assert len(out) == 5
    assert all(r["score"] is None and r["pc1"] is None for r in out)


def test_scores_ignore_partitioning(spark):
    df = _seven(spark, panels=(1, 2))
    a = S.composite_index(df, ["a", "b", "c"], batch_size=4)
    b = S.composite_index(df.repartition(5).sortWithinPartitions(F.rand(7)), ["a", "b", "c"], batch_size=4)
    key = lambda r: (r["panel_id"], r["date"])
    x = sorted(a.collect(), key=key)
    y = sorted(b.collect(), key=key)
    assert [round(r["score"], 9) for r in x] == [round(r["score"], 9) for r in y]


@pytest.mark.parametrize("size", [30, None])
def test_composite_matches_brute_force(spark, root, size):
    aligned = duck(root, panel.ALIGN_PANEL_SQL).sort_values(["panel_id", "date"])
    got = spark_rows(index.composite_index(spark, root, batch_size=size))
    got = got.sort_values(["panel_id", "date"])
    feats = ["sprd_10_2", "repo_on", "cb_assets", "jobless_init", "tone_econ"]
    for pid, g in aligned.groupby("panel_id"):
        mine = got[got.panel_id == pid]
        assert len(mine) == len(g)
        if len(g) < 2:
            continue
        score, pcs, _, _ = R.composite(g[feats].to_numpy(dtype=float), 2, size)
        assert np.allclose(mine["score"].to_numpy(dtype=float), score, atol=1e-6, equal_nan=True)
        assert np.allclose(mine["pc1"].to_numpy(dtype=float), pcs[:, 0], atol=1e-6, equal_nan=True)
        assert np.allclose(mine["pc2"].to_numpy(dtype=float), pcs[:, 1], atol=1e-6, equal_nan=True)


@pytest.mark.parametrize("name,job,sql", [
    ("column_stats", index.column_stats, index.COLUMN_STATS_SQL),
    ("standardize", index.standardize, index.STANDARDIZE_SQL),
    ("feature_correlation", index.feature_correlation, index.FEATURE_CORRELATION_SQL),
])
def test_statistics_match_result_sql(spark, root, name, job, sql):
    assert_same(job(spark, root), duck(root, sql))


def test_scores_lie_in_range_and_ranks_are_dense(spark, root):
    ranked = spark_rows(index.order_by_date(spark, root))
    for _, g in ranked.groupby("panel_id"):
        assert sorted(g["rank"]) == list(range(1, len(g) + 1))
        s = g["score"].dropna()
        if len(s):
            assert s.min() == pytest.approx(0) and s.max() == pytest.approx(100)


def test_contributions_add_up_to_the_scores(spark, root):
    points = index.index_contributions(spark, root).toPandas()
    scores = index.composite_index(spark, root).select("panel_id", "date", "score").join(
        index.weighted_index(spark, root), ["panel_id", "date"]).toPandas()
    assert len(points) == 5 * len(scores)
    sums = points.groupby(["panel_id", "date"])[["points", "change"]].sum(min_count=5).reset_index()
    both = scores.merge(sums, on=["panel_id", "date"]).sort_values(["panel_id", "date"])
    raw = both.groupby("panel_id")["raw"]
    low, high = raw.transform("min"), raw.transform("max")
    assert np.allclose(both["points"], both["score"] + 100 * low / (high - low), atol=1e-6, equal_nan=True)
    assert np.allclose(both["change"], both.groupby("panel_id")["score"].diff(), atol=1e-6, equal_nan=True)
