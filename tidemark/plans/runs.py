"""Scheduled runs: the index job, the snapshot job and their run-level reports.

A run fetches each catalog series of its job for one panel; retries and
duplicate landings mean several payloads per (run, series), of which the
last fetched counts. All payload facts are computed from one parse of each
body, and only slim rows (never bodies) cross a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import iso_date, utc_date, utc_stamp_text
from tidemark.functions.numeric import usable_number
from tidemark.functions.params import year_start
from tidemark.operators import align as A
from tidemark.operators import payloads as P
from tidemark.operators import stats as S
from tidemark.operators import tone as N
from tidemark.operators import vintages as V
from tidemark.plans.index import BATCH
from tidemark.plans.ingest import CLEAN_LENIENT_SQL, CLEAN_STRICT_SQL, PAYLOAD_VERDICTS_SQL
from tidemark.plans.sql_common import DAILY_TONE_CTE, all_present, fill_cols, iso, pivot_cols, usable, year_back
from tidemark.session import checkpoint_root
from tidemark.sources.catalog import Catalog, Series
from tidemark.sources.responses import landed_payloads
from tidemark.sources.tables import Tables

# Source label written into each snapshot's meta block, as published snapshots carry it.
DEFAULT_SOURCE = "Federal Reserve Bank of St. Louis"


def _last_fetched_order() -> Column:
    return F.struct(F.col("fetched_at"), (-F.col("payload_id")).alias("neg_id"))


def _latest(judged: DataFrame, fields: list[str]) -> DataFrame:
    """Per (run, series), the named fields of the last fetched payload, and attempts."""
    pick = F.max_by(F.struct(*fields), _last_fetched_order())
    return (judged.groupBy("run_id", "series_id")
            .agg(pick.alias("p"), F.count(F.lit(1)).alias("attempts"))
            .select("run_id", "series_id", "p.*", "attempts"))


def _series_grid(runs: DataFrame, by_job: dict[str, list[Series]]) -> DataFrame:
    """One row per run and each catalog series its job fetches (generated, not joined)."""
    def entries(series: list[Series]) -> Column:
        return F.array(*[F.struct(F.lit(s.series_id).alias("series_id"), F.lit(s.alias).alias("alias"),
                                  F.lit(s.position).alias("position")) for s in series])

    choice = None
    for job, series in by_job.items():
        choice = (F.when(F.col("job") == job, entries(series)) if choice is None
                  else choice.when(F.col("job") == job, entries(series)))
    return runs.select("run_id", "panel_id", "job", F.inline(choice))


# -- index job ---------------------------------------------------------------

def index_runs_scored(spark: SparkSession, root: str, batch_size: int | None = BATCH) -> DataFrame:
    """Every index run's composite score on each of its aligned dates.

    For each run and feed index series, the last fetched payload is cleaned
    leniently; the run's panel adds its daily news tone. The long frame of
    each run is aligned on its own as_of and scored keyed by run.
    """
    t = Tables(spark, root)
    cat = Catalog(t.indicator_catalog)
    runs = t.fetch_runs.where(F.col("job") == "index").select("run_id", "panel_id", "as_of", "started_at")
    feed_ids = [s.series_id for s in cat.feed_index_series]
    pay = landed_payloads(spark, root).where(F.col("series_id").isin(*feed_ids))
    latest = P.latest_payloads(pay.select("payload_id", "run_id", "series_id", "fetched_at", "status"))
    windows = runs.select("run_id", "panel_id", "as_of")
    chosen = latest.select("payload_id", "run_id").join(windows, "run_id").drop("run_id")
    feed = P.clean_lenient(pay, carry=("run_id",)).join(chosen, "payload_id")
    run_days = windows.select("run_id", "panel_id", "as_of",
                              F.explode(F.sequence(year_start(F.col("as_of")), F.col("as_of"))).alias("date"))
    daily = N.daily_tone(t.tone_records).where(F.col("tone").isNotNull())
    tone = (run_days.join(daily, ["panel_id", "date"])
            .select("run_id", "panel_id", "as_of", F.lit(cat.tone_series_id).alias("series_id"),
                    "date", F.col("tone").alias("value")))
    long = A.union_series(feed.select("run_id", "panel_id", "as_of", "series_id", "date", "value"), tone)
    keys = ("run_id", "panel_id")
    ids = [s.series_id for s in cat.index_series]
    panel = A.align_panel(long, ids, F.col("as_of"), keys)
    return S.composite_index(panel, cat.index_features, keys, batch_size=batch_size)


def index_job(spark: SparkSession, root: str, batch_size: int | None = BATCH) -> DataFrame:
    """One row per index run and aligned date with its score and components."""
    return index_runs_scored(spark, root, batch_size).select("run_id", "panel_id", "date", "score", "pc1", "pc2")


def restatement_report(spark: SparkSession, root: str) -> DataFrame:
    """How much each index run rewrites its panel's previous run on shared dates."""
    t = Tables(spark, root)
    scored = index_job(spark, root)
    runs = (t.fetch_runs.where(F.col("job") == "index")
            .join(scored.select("run_id").distinct(), "run_id", "left_semi")
            .select("run_id", "panel_id", "started_at"))
    w = Window.partitionBy("panel_id").orderBy("started_at", "run_id")
    pairs = runs.withColumn("prev_run_id", F.lag("run_id").over(w)).where(F.col("prev_run_id").isNotNull())
    cur = scored.select("run_id", "date", F.col("score").alias("s"))
    prev = scored.select(F.col("run_id").alias("prev_run_id"), "date", F.col("score").alias("p"))
    both = (pairs.join(cur, "run_id").join(prev, ["prev_run_id", "date"])
            .where(F.col("s").isNotNull() & F.col("p").isNotNull())
            .groupBy("run_id").agg(F.count(F.lit(1)).alias("shared"),
                                   F.max(F.abs(F.col("s") - F.col("p"))).alias("max_change"),
                                   F.avg(F.abs(F.col("s") - F.col("p"))).alias("mean_change")))
    return (pairs.join(both, "run_id", "left")
            .select("run_id", "panel_id", "prev_run_id",
                    F.coalesce("shared", F.lit(0)).cast("long").alias("shared"), "max_change", "mean_change"))


# -- snapshot job ------------------------------------------------------------

def judged_payloads(spark: SparkSession, root: str, job: str | None = None) -> DataFrame:
    """Every payload (of ``job``'s runs, if given) judged on its run's window."""
    t = Tables(spark, root)
    runs = t.fetch_runs if job is None else t.fetch_runs.where(F.col("job") == job)
    pay = landed_payloads(spark, root)
    checks = P.payload_checks(pay)
    if job is not None:
        checks = checks.join(runs.select("run_id"), "run_id", "left_semi")
    return P.judge(checks, P.run_windows(runs))


def _snapshot_runs(t: Tables) -> DataFrame:
    return t.fetch_runs.where(F.col("job") == "snapshot").select("run_id", "panel_id", "as_of", "started_at")


def _snapshot_series(spark: SparkSession, root: str, fields: list[str]) -> tuple[DataFrame, DataFrame]:
    """Snapshot runs, and per run and snapshot series the ``fields`` of its last fetched payload."""
    t = Tables(spark, root)
    start, end = F.col("window_start"), F.col("window_end")
    series = F.transform(F.filter("strict_records", lambda r: P._in_window(r, start, end)),
                         lambda r: F.struct(r["d"].alias("d"), r["v"].alias("v")))
    judged = judged_payloads(spark, root, "snapshot").withColumn("series", series)
    runs = _snapshot_runs(t)
    grid = _series_grid(runs.withColumn("job", F.lit("snapshot")),
                        {"snapshot": Catalog(t.indicator_catalog).snapshot_series})
    return runs, grid.join(_latest(judged, fields), ["run_id", "series_id"], "left")


def _gate_columns() -> list[Column]:
    """Over a run's series: how many failed, and the first of them in catalog order."""
    failing = F.coalesce(F.col("verdict") != "ok", F.lit(True))
    return [F.count_if(failing).cast("int").alias("failures"),
            F.min(F.when(failing, F.struct("position", "alias")))["alias"].alias("first_failure")]


def snapshot_gate(spark: SparkSession, root: str) -> DataFrame:
    """One row per snapshot run: whether every series arrived and passed. Moves verdicts only, no records."""
    runs, series = _snapshot_series(spark, root, ["payload_id", "verdict"])
    return (runs.join(series.groupBy("run_id").agg(*_gate_columns()), "run_id", "left")
            .select("run_id", "panel_id", "started_at", (F.col("failures") == 0).alias("passed"), "first_failure",
                    "failures"))


def snapshot_judged(spark: SparkSession, root: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """One row per snapshot run: its gate and, when it passed, its document.

    The last fetched payload of each (run, series) carries both its verdict and its records inside the run's
    window, so the gate and the document come from one aggregation and the bodies are parsed once.
    """
    runs, series = _snapshot_series(spark, root, ["payload_id", "verdict", "series"])
    per_run = series.groupBy("run_id").agg(
        *_gate_columns(), F.array_sort(F.collect_list(F.struct("position", "alias", "series"))).alias("e"))
    passed = F.col("failures") == 0
    data = F.map_from_entries(F.transform("e", lambda x: F.struct(x["alias"], x["series"])))
    meta = F.struct(utc_stamp_text("started_at").alias("updated"), F.lit(source).alias("source"))
    return (runs.join(per_run, "run_id", "left")
            .select("run_id", "panel_id", "started_at", passed.alias("passed"), "first_failure", "failures",
                    F.when(passed, meta).alias("meta"), F.when(passed, data).alias("data")))


def completeness_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot run: did every snapshot series arrive and pass, and the first failure."""
    return snapshot_gate(spark, root).select("run_id", "passed", "first_failure", "failures")


def nest_series(spark: SparkSession, root: str) -> DataFrame:
    """Each ok snapshot payload's cleaned records as one ordered array."""
    t = Tables(spark, root)
    cat = Catalog(t.indicator_catalog)
    nested = P.nest_series(judged_payloads(spark, root, "snapshot"))
    return (nested.join(cat.broadcast().select("series_id", "alias"), "series_id")
            .select("payload_id", "run_id", "alias", "series"))


def snapshot_document(spark: SparkSession, root: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """The snapshot document of every passing run: meta stamp plus alias-to-series map."""
    return snapshot_judged(spark, root, source).where("passed").select("run_id", "meta", "data")


def snapshot_job(spark: SparkSession, root: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """One row per snapshot run: the gate and, when it passed, the document."""
    return (snapshot_judged(spark, root, source)
            .select("run_id", "panel_id", "passed", "first_failure",
                    F.col("meta.updated").alias("updated"), "data"))


def snapshot_publish_versions(spark: SparkSession, root: str) -> DataFrame:
    """Version numbers of passing snapshot runs per panel, and the current one."""
    return versions(snapshot_gate(spark, root))


def versions(runs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Number passed runs per panel by (started_at, run_id) and mark the last as current.

    ``carry`` names further columns of ``runs`` to keep on each row.
    """
    order = Window.partitionBy("panel_id").orderBy("started_at", "run_id")
    whole = Window.partitionBy("panel_id")
    passed = F.coalesce(F.col("passed"), F.lit(False))
    key = F.struct("started_at", "run_id")
    version = F.sum(passed.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    last = F.max(F.when(passed, key)).over(whole)
    return runs.select("run_id", "panel_id", "started_at", passed.alias("passed"),
                       F.when(passed, version).cast("int").alias("version"),
                       F.coalesce(passed & (key == last), F.lit(False)).alias("current"), *carry)


def current_snapshot(spark: SparkSession, root: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Per panel, the document of its current version."""
    newest = F.max_by(F.struct("run_id", "meta", "data"), F.struct("started_at", "run_id"))
    return (snapshot_judged(spark, root, source).where("passed").groupBy("panel_id")
            .agg(newest.alias("r"), F.count("*").cast("int").alias("version"))
            .select("panel_id", "r.run_id", "version", "r.meta", "r.data"))


def document_changes(docs: DataFrame) -> DataFrame:
    """What each version of a panel's snapshot changed against the version before it, alias by alias.

    Takes ``run_id``, ``panel_id``, ``started_at``, ``passed`` and ``data``. Dates compare as text, as they are written.
    A date that a version lists several times has several values, compared as a whole and in any order.
    """
    by_version = Window.partitionBy("panel_id").orderBy("version")
    steps = (versions(docs).where("passed").select(
        "run_id", "panel_id", "version", F.lag("run_id").over(by_version).alias("prev_run_id"),
        F.lead("run_id").over(by_version).alias("next_run_id")))
    # Every document counts twice: as the new version of its own run and as the old one of the next.
    roles = F.array(F.struct(F.when(F.col("prev_run_id").isNotNull(), F.col("run_id")).alias("run_id"),
                             F.lit(True).alias("new")),
                    F.struct(F.col("next_run_id").alias("run_id"), F.lit(False).alias("new")))
    observed = (docs.select("run_id", "data").join(steps, "run_id")
                .select(roles.alias("roles"), F.explode("data").alias("alias", "series"))
                .select("alias", "series", F.inline("roles")).where("run_id IS NOT NULL")
                .select("run_id", "alias", "new", F.inline("series")))
    dates = observed.groupBy("run_id", "alias", "d").agg(
        F.sort_array(F.collect_list(F.when(F.col("new"), F.col("v")))).alias("now"),
        F.sort_array(F.collect_list(F.when(~F.col("new"), F.col("v")))).alias("before"))
    added, removed = F.size("before") == 0, F.size("now") == 0
    same = F.col("now") == F.col("before")
    counts = dates.groupBy("run_id", "alias").agg(
        F.count_if(added).alias("added"), F.count_if(removed).alias("removed"),
        F.count_if(~added & ~removed & ~same).alias("revised"), F.count_if(same).alias("unchanged"))
    return counts.join(steps, "run_id").select("run_id", "alias", "panel_id", "prev_run_id", "version", "added",
                                               "removed", "revised", "unchanged")


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Dates added, dropped and revised by every published snapshot version after a panel's first."""
    checkpoint_root(spark)
    judged = snapshot_judged(spark, root).where("passed")
    return document_changes(judged.select("run_id", "panel_id", "started_at", "passed", "data").checkpoint())


def liquidity(snapshots: DataFrame) -> DataFrame:
    """Daily net liquidity (billions) and credit spread (percentage points) from snapshot documents.

    Takes ``panel_id`` and ``data``, a map from alias to observations. Each series carries its last value forward; a
    panel starts on the first date on which all five have one. Texts that are no date and values that are no finite
    number are skipped, and of several values on one date the greatest counts.
    """
    aliases = ["ASSETS", "TGA", "REPO", "BAA", "Y10"]
    rows = (snapshots.select("panel_id", F.explode("data").alias("alias", "series"))
            .select("panel_id", "alias", F.inline("series"))
            .select("panel_id", "alias", iso_date("d").alias("date"), "v")
            .where(F.col("date").isNotNull() & ~F.isnan("v") & (F.abs("v") < float("inf"))))
    days = rows.groupBy("panel_id", "date").pivot("alias", aliases).agg(F.max("v"))
    so_far = Window.partitionBy("panel_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (days.select("panel_id", "date", *(F.last(a, ignorenulls=True).over(so_far).alias(a) for a in aliases))
            .dropna().select("panel_id", "date",
                             ((F.col("ASSETS") - F.col("TGA")) / 1000 - F.col("REPO")).alias("net_liquidity"),
                             (F.col("BAA") - F.col("Y10")).alias("credit_spread")))


def net_liquidity(spark: SparkSession, root: str) -> DataFrame:
    """Net liquidity and credit spread of every panel with a published snapshot."""
    return liquidity(current_snapshot(spark, root))


def run_failure_detail(spark: SparkSession, root: str) -> DataFrame:
    """Every run's fetch outcome, series by series."""
    t = Tables(spark, root)
    cat = Catalog(t.indicator_catalog)
    judged = judged_payloads(spark, root)
    latest = _latest(judged, ["payload_id", "verdict"])
    grid = _series_grid(t.fetch_runs, {"index": cat.feed_index_series, "snapshot": cat.snapshot_series})
    return (grid.join(latest, ["run_id", "series_id"], "left")
            .select("run_id", "series_id", "alias", "position", "payload_id",
                    F.coalesce("verdict", F.lit("absent")).alias("verdict"),
                    F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts")))


def feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Compares what every run was served with the vintage feed as it stood on the day of the fetch.

    One row per run and series: dates on which both give the same value, different ones, or only one of them a value.
    Every vintage is valid until the next one of its date, so each date of a run meets exactly one.
    """
    t = Tables(spark, root)
    pay = landed_payloads(spark, root)
    chosen = (_latest(pay, ["payload_id", "panel_id", "fetched_at"])
              .join(P.run_windows(t.fetch_runs), "run_id", "left")
              .select("run_id", "series_id", "panel_id", "payload_id", utc_date("fetched_at").alias("day"),
                      "window_start", "window_end"))
    windows = chosen.select("payload_id", "window_start", "window_end")
    served = (P.clean_lenient(pay).select("payload_id", "date", "value").join(windows, "payload_id")
              .where(F.col("date").between(F.col("window_start"), F.col("window_end")))
              .select("payload_id", "date", F.col("value").alias("p"), F.lit(None).cast("double").alias("f")))
    following = F.lead("realtime_start").over(Window.partitionBy(*V.KEY).orderBy("realtime_start"))
    vintages = (V.vintage_rows(t.observations).withColumn("until", following)
                .select("panel_id", "series_id", F.col("obs_date").alias("date"), "realtime_start", "until",
                        usable_number("value").alias("f")).where(F.col("f").isNotNull()))
    stood = (chosen.join(vintages, ["panel_id", "series_id"])
             .where(F.col("date").between(F.col("window_start"), F.col("window_end"))
                    & (F.col("realtime_start") <= F.col("day"))
                    & (F.col("until").isNull() | (F.col("until") > F.col("day"))))
             .select("payload_id", "date", F.lit(None).cast("double").alias("p"), "f"))
    p, f = F.col("p"), F.col("f")
    counts = (served.unionByName(stood).groupBy("payload_id", "date").agg(F.max("p").alias("p"), F.max("f").alias("f"))
              .groupBy("payload_id").agg(
                  F.count_if(p == f).alias("same"), F.count_if(p != f).alias("different"),
                  F.count_if(f.isNull()).alias("only_payload"), F.count_if(p.isNull()).alias("only_feed"),
                  F.max(F.when(p != f, F.abs(p - f))).alias("max_gap")))
    return chosen.join(counts, "payload_id", "left").select(
        "run_id", "series_id", "panel_id", "payload_id",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("same", "different", "only_payload", "only_feed")), "max_gap")


# -- result SQL (DuckDB, tables as views) ---------------------------------

_LATEST = """latest AS (
  SELECT run_id, series_id, payload_id, attempts FROM (
    SELECT run_id, series_id, payload_id,
           row_number() OVER (PARTITION BY run_id, series_id ORDER BY fetched_at DESC, payload_id) AS rn,
           count(*) OVER (PARTITION BY run_id, series_id) AS attempts
    FROM payloads) WHERE rn = 1)"""

_GATE_CTES = f"""verdicts AS ({PAYLOAD_VERDICTS_SQL}),
{_LATEST},
grid AS (SELECT r.run_id, r.panel_id, r.started_at, k.series_id, k.alias, k.position
         FROM fetch_runs r JOIN indicator_catalog k ON r.job = 'snapshot' AND k.in_snapshot),
judged AS (SELECT g.*, l.payload_id, v.verdict, coalesce(v.verdict <> 'ok', true) AS failing
           FROM grid g LEFT JOIN latest l USING (run_id, series_id) LEFT JOIN verdicts v USING (payload_id)),
gate AS (SELECT run_id, any_value(panel_id) AS panel_id, any_value(started_at) AS started_at,
                NOT bool_or(failing) AS passed,
                arg_min(alias, position) FILTER (WHERE failing) AS first_failure,
                CAST(count(*) FILTER (WHERE failing) AS INTEGER) AS failures
         FROM judged GROUP BY run_id)"""

COMPLETENESS_GATE_SQL = f"WITH {_GATE_CTES} SELECT run_id, passed, first_failure, failures FROM gate"

SNAPSHOT_PUBLISH_VERSIONS_SQL = f"""WITH {_GATE_CTES},
n AS (SELECT run_id, panel_id, started_at, passed,
             sum(CASE WHEN passed THEN 1 ELSE 0 END) OVER (PARTITION BY panel_id ORDER BY started_at, run_id
                                                           ROWS UNBOUNDED PRECEDING) AS cnt FROM gate),
cur AS (SELECT panel_id, arg_max(run_id, (started_at, run_id)) AS run_id FROM gate WHERE passed GROUP BY panel_id)
SELECT n.run_id, n.panel_id, n.started_at, n.passed,
       CASE WHEN n.passed THEN CAST(cnt AS INTEGER) END AS version,
       coalesce(n.run_id = cur.run_id, false) AS current
FROM n LEFT JOIN cur USING (panel_id)"""

RUN_FAILURE_DETAIL_SQL = f"""WITH verdicts AS ({PAYLOAD_VERDICTS_SQL}),
{_LATEST},
grid AS (SELECT r.run_id, k.series_id, k.alias, k.position FROM fetch_runs r JOIN indicator_catalog k
         ON (r.job = 'index' AND k.origin = 'feed' AND k.in_index) OR (r.job = 'snapshot' AND k.in_snapshot))
SELECT g.run_id, g.series_id, g.alias, g.position, l.payload_id,
       coalesce(v.verdict, 'absent') AS verdict, coalesce(l.attempts, 0) AS attempts
FROM grid g LEFT JOIN latest l USING (run_id, series_id) LEFT JOIN verdicts v USING (payload_id)"""

_NESTED = f"""strict AS ({CLEAN_STRICT_SQL}),
win AS (SELECT run_id, as_of - lookback_days AS ws, as_of AS we FROM fetch_runs),
nested AS (
  SELECT s.payload_id, any_value(p.run_id) AS run_id, any_value(p.series_id) AS series_id,
         list({{'d': s.d, 'v': s.v}} ORDER BY s.pos) AS series
  FROM strict s JOIN payloads p USING (payload_id) JOIN win w ON p.run_id = w.run_id
  WHERE {iso('s.d')} IS NULL OR {iso('s.d')} BETWEEN w.ws AND w.we
  GROUP BY s.payload_id)"""

NEST_SERIES_SQL = f"""WITH verdicts AS ({PAYLOAD_VERDICTS_SQL}), {_NESTED}
SELECT n.payload_id, n.run_id, k.alias, n.series
FROM nested n JOIN verdicts v USING (payload_id) JOIN indicator_catalog k ON k.series_id = n.series_id
JOIN fetch_runs r ON r.run_id = n.run_id
WHERE v.verdict = 'ok' AND r.job = 'snapshot'"""

SNAPSHOT_JOB_SQL = f"""WITH {_GATE_CTES}, {_NESTED},
doc AS (SELECT j.run_id, map_from_entries(list({{'k': j.alias, 'v': n.series}} ORDER BY j.position)) AS data
        FROM judged j JOIN nested n USING (payload_id) GROUP BY j.run_id)
SELECT g.run_id, g.panel_id, g.passed, g.first_failure,
       CASE WHEN g.passed THEN strftime(timezone('UTC', g.started_at), '%Y-%m-%d %H:%M:%S UTC') END AS updated,
       CASE WHEN g.passed THEN d.data END AS data
FROM gate g LEFT JOIN doc d USING (run_id)"""

INDEX_RUN_PANELS_SQL = f"""WITH {DAILY_TONE_CTE},
lenient AS ({CLEAN_LENIENT_SQL}),
{_LATEST},
runs AS (SELECT run_id, panel_id, as_of FROM fetch_runs WHERE job = 'index'),
feed AS (SELECT r.run_id, r.panel_id, r.as_of, c.series_id, c.date, c.value
         FROM runs r JOIN latest l ON l.run_id = r.run_id
         JOIN indicator_catalog k ON k.series_id = l.series_id AND k.in_index AND k.origin = 'feed'
         JOIN lenient c ON c.payload_id = l.payload_id),
tone AS (SELECT r.run_id, r.panel_id, r.as_of, 'TONE_ECON' AS series_id, t.date, t.tone AS value
         FROM runs r JOIN daily_t t ON t.panel_id = r.panel_id WHERE t.tone IS NOT NULL),
long_r AS (SELECT * FROM feed UNION ALL SELECT * FROM tone),
win AS (SELECT * FROM long_r WHERE date BETWEEN {year_back('as_of')} AND as_of),
piv AS (SELECT run_id, panel_id, date,
         {pivot_cols()}
  FROM win GROUP BY run_id, panel_id, date),
fill AS (SELECT run_id, panel_id, date,
         {fill_cols('date', 'run_id')}
  FROM piv)
SELECT * FROM fill WHERE {all_present()}"""

FEED_RECONCILIATION_SQL = f"""WITH lenient AS ({CLEAN_LENIENT_SQL}),
{_LATEST},
chosen AS (SELECT l.run_id, l.series_id, p.panel_id, l.payload_id, CAST(timezone('UTC', p.fetched_at) AS DATE) AS day,
                  r.as_of - r.lookback_days AS ws, r.as_of AS we
           FROM latest l JOIN payloads p USING (payload_id) LEFT JOIN fetch_runs r ON r.run_id = l.run_id),
served AS (SELECT c.payload_id, n.date, max(n.value) AS p FROM chosen c JOIN lenient n USING (payload_id)
           WHERE n.date BETWEEN c.ws AND c.we GROUP BY ALL),
ranked AS (SELECT c.payload_id, o.obs_date AS date, o.value,
                  row_number() OVER (PARTITION BY c.payload_id, o.obs_date ORDER BY o.realtime_start DESC,
                                     o.loaded_at DESC, o.value DESC NULLS LAST) AS rn
           FROM chosen c JOIN observations o ON o.panel_id = c.panel_id AND o.series_id = c.series_id
           WHERE o.realtime_start <= c.day AND o.obs_date BETWEEN c.ws AND c.we),
stood AS (SELECT payload_id, date, {usable('value')} AS f FROM ranked WHERE rn = 1 AND {usable('value')} IS NOT NULL),
dates AS (SELECT payload_id, date, p, f FROM served FULL JOIN stood USING (payload_id, date))
SELECT c.run_id, c.series_id, c.panel_id, c.payload_id, count(*) FILTER (WHERE p = f) AS same,
       count(*) FILTER (WHERE p <> f) AS different, count(*) FILTER (WHERE p IS NOT NULL AND f IS NULL) AS only_payload,
       count(*) FILTER (WHERE f IS NOT NULL AND p IS NULL) AS only_feed, max(abs(p - f)) FILTER (WHERE p <> f) AS max_gap
FROM chosen c LEFT JOIN dates d USING (payload_id) GROUP BY ALL"""
