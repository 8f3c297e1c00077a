"""History queries checked against separate runs of the queries they summarise."""

import pytest
from pyspark.sql import functions as F

from tidemark.functions.params import last_as_of, year_start
from tidemark.plans import index, runs
from tests.compare import spark_rows


def test_rolling_index_equals_separate_fits(spark, small_root):
    days = ["2026-01-01", "2026-03-17", "2026-06-30"]
    rolled = spark_rows(index.rolling_asof_index(spark, small_root, start=days[0], end=days[-1]))
    for day in days:
        want = spark_rows(index.latest_score(spark, small_root, as_of=day))
        got = rolled[rolled.as_of.astype(str) == day]
        assert len(got) == len(want), day
        for _, w in want.iterrows():
            g = got[got.panel_id == w.panel_id].iloc[0]
            assert str(g.date) == str(w.date)
            for c in ("score", "pc1", "pc2"):
                assert (g[c] != g[c] and w[c] != w[c]) or g[c] == pytest.approx(w[c], abs=1e-6), (day, c)


def test_a_date_leaves_the_year_after_its_last_day(spark):
    dates = spark.range(1500).select(F.date_add(F.lit("2023-01-01").cast("date"), F.col("id").cast("int")).alias("date"))
    last = last_as_of(F.col("date"))
    assert dates.where((year_start(last) <= F.col("date")) & (year_start(F.date_add(last, 1)) > F.col("date"))).count() == 1500


def test_restatement_report_matches_pairwise_diffs(spark, root):
    job = spark_rows(runs.index_job(spark, root))
    meta = spark_rows(spark.read.parquet(f"{root}/fetch_runs.parquet").where("job = 'index'"))
    meta = meta[meta.run_id.isin(job.run_id.unique())].sort_values(["panel_id", "started_at", "run_id"])
    expected = {}
    for _, g in meta.groupby("panel_id"):
        ids = list(g.run_id)
        for prev, cur in zip(ids, ids[1:]):
            a = job[job.run_id == cur].set_index("date")["score"]
            b = job[job.run_id == prev].set_index("date")["score"]
            both = (a - b).dropna().abs()
            expected[cur] = (prev, len(both), both.max() if len(both) else None)
    got = spark_rows(runs.restatement_report(spark, root))
    assert set(got.run_id) == set(expected)
    for _, r in got.iterrows():
        prev, shared, mx = expected[r.run_id]
        assert (r.prev_run_id, r.shared) == (prev, shared)
        assert (mx is None and r.max_change != r.max_change) or r.max_change == pytest.approx(mx, abs=1e-9)
