"""Snapshot runs decided while their payloads land, against replaying every moment."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.gates import gate_decisions
from tidemark.plans import runs as R
from tidemark.sources.catalog import Catalog
from tidemark.streaming import jobs as J
from tests.compare import assert_same, spark_rows

START = dt.datetime(2026, 1, 2, 6)


@pytest.fixture(scope="module")
def series(spark, small_root):
    return Catalog(spark.read.parquet(f"{small_root}/indicator_catalog.parquet")).snapshot_series


def _replayed(series, started, payloads):
    """The decision of one run by looking at every moment in turn."""
    deadline = started + dt.timedelta(minutes=5)
    moments = sorted({p[3] for p in payloads if p[3] <= deadline}) + [deadline]
    for now in moments:
        last = {}
        for p in sorted((p for p in payloads if p[3] <= now), key=lambda p: (p[3], -p[2])):
            last[p[1]] = p[4]
        failed = [s.alias for s in series if last.get(s.series_id) != "ok"]
        if not failed or now == deadline:
            return now, not failed, failed[0] if failed else None, len(failed), [s.alias for s in series if s.series_id not in last]


def test_decisions_equal_replaying_every_moment(spark, series):
    """Made-up runs with retries, double landings, late payloads and gaps."""
    rng, runs, payloads = random.Random(3), [], []
    for run in range(60):
        started = START + dt.timedelta(minutes=run)
        runs.append((run, started))
        for s in series:
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3]) if run % 3 else 1):
                at = started + dt.timedelta(seconds=rng.randrange(0, 400 if run % 3 else 200, 20))
                payloads.append((run, s.series_id, len(payloads), at, rng.choice(["ok", "ok", "ok", "http_error"]) if run % 3 else "ok"))
        payloads.append((run, "OTHER", len(payloads), started, "bad_json"))
    found = gate_decisions(spark.createDataFrame(runs, "run_id long, started_at timestamp"), spark.createDataFrame(
        payloads, "run_id long, series_id string, payload_id long, fetched_at timestamp, verdict string"), series, "5 MINUTES")
    expected = {run: _replayed(series, started, [p for p in payloads if p[0] == run]) for run, started in runs}
    utc = {r.run_id: tuple(r)[1:] for r in found.collect()}
    assert utc == expected and len({x[1] for x in expected.values()}) == 2


def test_runs_are_reported_once_and_at_their_deadline(spark, scratch, root):
    base = f"{scratch}/gate-{random.random()}"
    payloads, runs = spark.read.parquet(f"{root}/payloads.parquet"), f"{root}/fetch_runs.parquet"
    catalog = spark.read.parquet(f"{root}/indicator_catalog.parquet")
    middle = payloads.select(F.percentile_approx(F.unix_micros("fetched_at"), 0.5)).first()[0]
    early, reported = F.unix_micros("fetched_at") <= middle, []
    for i, part in enumerate((payloads.where(early), payloads.where(~early))):
        part.write.parquet(f"{base}/in/{i}")
        J.snapshot_gate_stream(spark, f"{base}/in/*", runs, catalog, f"{base}/out", f"{base}/checkpoint").awaitTermination()
        reported.append({tuple(map(str, r)) for r in J.gate_table(spark, f"{base}/out").collect()})
    J.close_due_runs(spark, runs, catalog, f"{base}/out")
    J.close_due_runs(spark, runs, catalog, f"{base}/out")
    decisions = J.gate_table(spark, f"{base}/out")
    assert reported[0] <= reported[1] <= {tuple(map(str, r)) for r in decisions.collect()}
    snapshots = spark.read.parquet(runs).where("job = 'snapshot'")
    assert decisions.count() == snapshots.count() == decisions.select("run_id").distinct().count()
    after = payloads.join(decisions, "run_id").where("fetched_at > decided_at").select("run_id").distinct()
    settled = decisions.join(after, "run_id", "left_anti")
    gate = R.completeness_gate(spark, root).join(settled.select("run_id"), "run_id", "left_semi")
    assert_same(settled.select(gate.columns), spark_rows(gate))
