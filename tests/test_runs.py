"""Run-level queries: gates, versions, failure detail and the snapshot document."""

import pytest

from tidemark.plans import runs
from tests.compare import assert_same, duck

CASES = [
    ("completeness_gate", runs.completeness_gate, runs.COMPLETENESS_GATE_SQL),
    ("snapshot_publish_versions", runs.snapshot_publish_versions, runs.SNAPSHOT_PUBLISH_VERSIONS_SQL),
    ("run_failure_detail", runs.run_failure_detail, runs.RUN_FAILURE_DETAIL_SQL),
    ("nest_series", runs.nest_series, runs.NEST_SERIES_SQL),
    ("feed_reconciliation", runs.feed_reconciliation, runs.FEED_RECONCILIATION_SQL),
    ("snapshot_job", runs.snapshot_job, runs.SNAPSHOT_JOB_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, root, name, job, sql):
    assert_same(job(spark, root), duck(root, sql))


def test_index_job_matches_brute_force(spark, root):
    import numpy as np

    from tests import pca_brute_force as R
    from tests.compare import spark_rows
    aligned = duck(root, runs.INDEX_RUN_PANELS_SQL).sort_values(["run_id", "date"])
    got = spark_rows(runs.index_job(spark, root)).sort_values(["run_id", "date"])
    feats = ["sprd_10_2", "repo_on", "cb_assets", "jobless_init", "tone_econ"]
    assert sorted(got.run_id.unique()) == sorted(aligned.run_id.unique())
    for rid, g in aligned.groupby("run_id"):
        mine = got[got.run_id == rid]
        assert list(mine.date.astype(str)) == list(g.date.dt.date.astype(str))
        if len(g) < 2:
            continue
        score, pcs, _, _ = R.composite(g[feats].to_numpy(dtype=float), 2, 30)
        assert np.allclose(mine["score"].to_numpy(dtype=float), score, atol=1e-6, equal_nan=True)
        assert np.allclose(mine["pc1"].to_numpy(dtype=float), pcs[:, 0], atol=1e-6, equal_nan=True)


def test_liquidity_carries_values_forward(spark):
    """Made-up snapshot of one panel."""
    data = """map('ASSETS', array(struct('2024-01-01' AS d, 7000000D AS v)), 'TGA', array(struct('2024-01-01' AS d, 500000D AS v)),
        'REPO', array(struct('2024-01-02' AS d, 200D AS v), struct('2024-01-02' AS d, 300D AS v), struct('soon' AS d, 9D AS v)),
        'BAA', array(struct('2024-01-01' AS d, 6.1D AS v), struct('2024-01-03' AS d, double('NaN') AS v)),
        'Y10', array(struct('2024-01-02' AS d, 4.2D AS v), struct('2024-01-04' AS d, 4.1D AS v)))"""
    found = runs.liquidity(spark.sql(f"SELECT 1L AS panel_id, {data} AS data")).orderBy("date").collect()
    assert [(r.date.day, round(r.net_liquidity, 6), round(r.credit_spread, 6)) for r in found] == [(2, 6200, 1.9), (4, 6200, 2.0)]


def test_changes_between_snapshot_versions(spark):
    """Made-up snapshots of one panel: a failed run stands between two that passed."""
    docs = spark.sql("""SELECT * FROM VALUES
        (7L, 1L, TIMESTAMP'2024-01-01', true, map('A', array(struct('2024-01-01' AS d, 1D AS v), struct('2024-01-02' AS d, 2D AS v),
            struct('soon' AS d, double('NaN') AS v), struct('2024-01-04' AS d, 4D AS v), struct('2024-01-04' AS d, 5D AS v)))),
        (8L, 1L, TIMESTAMP'2024-01-02', false, NULL),
        (9L, 1L, TIMESTAMP'2024-01-03', true, map('A', array(struct('2024-01-02' AS d, 3D AS v), struct('2024-01-03' AS d, 3D AS v),
            struct('soon' AS d, double('NaN') AS v), struct('2024-01-04' AS d, 5D AS v), struct('2024-01-04' AS d, 4D AS v))))
        AS t(run_id, panel_id, started_at, passed, data)""")
    assert [tuple(r) for r in runs.document_changes(docs).collect()] == [(9, "A", 1, 7, 2, 1, 1, 1, 2)]


def test_changes_add_up_to_the_dates_of_both_versions(spark, root):
    dates = {(r.run_id, k): len({x.d for x in v}) for r in runs.snapshot_document(spark, root).collect() for k, v in r.data.items()}
    numbered = runs.snapshot_publish_versions(spark, root).where("version > 1").count()
    rows = runs.snapshot_changes(spark, root).collect()
    assert len(rows) == 5 * numbered
    for r in rows:
        assert r.added + r.revised + r.unchanged == dates[r.run_id, r.alias]
        assert r.removed + r.revised + r.unchanged == dates[r.prev_run_id, r.alias]
