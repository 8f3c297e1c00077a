"""Jobs that score aligned panels: statistics, components and the composite index."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import epoch_millis, utc_date
from tidemark.functions.numeric import usable_number
from tidemark.functions.params import as_date, last_as_of, year_start
from tidemark.operators import align as A
from tidemark.operators import stats as S
from tidemark.operators import tone as N
from tidemark.operators import vintages as V
from tidemark.operators import wide as W
from tidemark.operators.rolling import rolling_index
from tidemark.plans.panel import DEFAULT_AS_OF, aligned_panel, long_frame
from tidemark.session import checkpoint_root
from tidemark.sources.catalog import Catalog
from tidemark.sources.tables import Tables
from tidemark.plans.sql_common import CURRENT_CTE, DAILY_TONE_CTE, FEATURES, aligned_cte, long_cte

BATCH = 30


def column_stats(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Count, mean, population deviation and extremes of each aligned feature."""
    panel, cat = aligned_panel(spark, root, as_of)
    return S.column_stats(panel, cat.index_features)


def standardize(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whole-sample z-scores of every aligned feature."""
    panel, cat = aligned_panel(spark, root, as_of)
    return S.standardize(panel, cat.index_features).select("panel_id", "date", *cat.index_features)


def batch_summaries(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                    batch_size: int = BATCH) -> DataFrame:
    """Count, means and scatter of each date-ordered batch of standardized rows."""
    panel, cat = aligned_panel(spark, root, as_of)
    z = S.standardize(panel, cat.index_features)
    return S.batch_summaries(z, cat.index_features, batch_size=batch_size)


def _model(spark: SparkSession, root: str, as_of, batch_size) -> DataFrame:
    panel, cat = aligned_panel(spark, root, as_of)
    return S.fit_model(panel, cat.index_features, batch_size=batch_size)[1]


def fit_incremental_pca(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                        batch_size: int = BATCH) -> DataFrame:
    """Two components per panel by the incremental batch update."""
    return _model(spark, root, as_of, batch_size)


def fit_exact_pca(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Two exact components per panel from the whole standardized sample."""
    return _model(spark, root, as_of, None)


def _scored(spark: SparkSession, root: str, as_of, batch_size) -> DataFrame:
    panel, cat = aligned_panel(spark, root, as_of)
    z, model = S.fit_model(panel, cat.index_features, batch_size=batch_size)
    return S.weighted_index(S.project(z, model, cat.index_features))


def project_components(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every standardized row scored on its panel's incremental components."""
    return _scored(spark, root, as_of, BATCH).select("panel_id", "date", "pc1", "pc2")


def weighted_index(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The raw index: component scores weighted by explained-variance ratios."""
    return _scored(spark, root, as_of, BATCH).select("panel_id", "date", "raw")


def minmax_scale(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The raw index rescaled to 0-100 per panel."""
    return S.minmax_scale(_scored(spark, root, as_of, BATCH)).select("panel_id", "date", "score")


def composite_index(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                    batch_size: int | None = BATCH) -> DataFrame:
    """The flagship: each panel's aligned features to a 0-100 composite score."""
    panel, cat = aligned_panel(spark, root, as_of)
    return S.composite_index(panel, cat.index_features, batch_size=batch_size).select(
        "panel_id", "date", "score", "pc1", "pc2")


def composite_index_exact(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The composite index with exact components instead of the batch fit."""
    return composite_index(spark, root, as_of, batch_size=None)


def order_by_date(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each panel's scored rows with their 1-based rank by date."""
    scored = composite_index(spark, root, as_of)
    rank = F.row_number().over(Window.partitionBy("panel_id").orderBy("date"))
    return scored.select("panel_id", "date", rank.alias("rank"), "score")


def latest_rows(scored: DataFrame, keys=("panel_id",)) -> DataFrame:
    """Per panel, the scored row with the greatest date."""
    return scored.groupBy(*keys).agg(F.max("date").alias("date"), *(F.max_by(c, "date").alias(c) for c in ("score", "pc1", "pc2")))


def latest_score(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each panel's most recent composite score and component scores."""
    return latest_rows(composite_index(spark, root, as_of))


def records(scored: DataFrame, keys=("panel_id",)) -> DataFrame:
    """Scored rows as the index's JSON records.

    ``date`` is epoch milliseconds at the start of the day, numbers are
    rounded to 10 decimals and NULL or NaN is written as ``null``.
    """
    def num(c: str):
        return F.round(F.nanvl(F.col(c), F.lit(None).cast("double")), 10)

    rec = F.to_json(F.struct(epoch_millis("date").alias("date"), num("score").alias("score"),
                             num("pc1").alias("pc1"), num("pc2").alias("pc2")),
                    {"ignoreNullFields": "false"})
    return scored.select(*keys, "date", rec.alias("record"))


def to_records(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The index's JSON records per panel and date."""
    return records(composite_index(spark, root, as_of))


def report(latest: DataFrame, keys=("panel_id",)) -> DataFrame:
    """Latest rows as report text: ISO date and two-decimal numbers."""
    def txt(c: str):
        return F.when(F.col(c).isNotNull(), F.format_string("%.2f", F.col(c)))

    return latest.select(*keys, F.date_format("date", "yyyy-MM-dd").alias("date_text"),
                         txt("score").alias("score_text"), txt("pc1").alias("pc1_text"),
                         txt("pc2").alias("pc2_text"))


def format_report(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each panel's latest score rendered as report text."""
    return report(latest_score(spark, root, as_of))


def index_contributions(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How many points each feature adds to every composite score, and which features moved it that day."""
    panel, cat = aligned_panel(spark, root, as_of)
    z, model = S.fit_model(panel, cat.index_features, batch_size=BATCH)
    scored = S.weighted_index(S.project(z, model, cat.index_features))
    return S.contributions(scored, cat.index_features, [s.series_id for s in cat.index_series])


def feature_correlation(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Pearson correlation of every pair of aligned features per panel."""
    panel, cat = aligned_panel(spark, root, as_of)
    return S.feature_correlation(panel, cat.index_features)


def pca_method_gap(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How far the incremental index departs from the exact-component index, per panel.

    Both fits share one alignment and one standardization; only the two
    small models differ, and both projections run in the same pass.
    """
    panel, cat = aligned_panel(spark, root, as_of)
    f = cat.index_features
    z = S.standardize(panel, f)
    inc = S.fit_components(S.batch_summaries(z, f, batch_size=BATCH))
    exact = S.fit_components(S.batch_summaries(z, f, batch_size=None))
    a = S.minmax_scale(S.weighted_index(S.project(z, inc, f))).select("panel_id", "date", F.col("score").alias("s_inc"))
    b = S.minmax_scale(S.weighted_index(S.project(z, exact, f))).select("panel_id", "date", F.col("score").alias("s_exact"))
    gap = F.abs(F.col("s_inc") - F.col("s_exact"))
    per = (a.join(b, ["panel_id", "date"]).groupBy("panel_id")
           .agg(F.count(F.lit(1)).alias("n"), F.max(gap).alias("max_gap"), F.avg(gap).alias("mean_gap")))
    ratios = (inc.select("panel_id", F.col("ratio")[0].alias("r_inc"))
              .join(exact.select("panel_id", F.col("ratio")[0].alias("r_exact")), "panel_id"))
    return (per.join(ratios, "panel_id", "left")
            .select("panel_id", "n", "max_gap", "mean_gap",
                    F.abs(F.col("r_inc") - F.col("r_exact")).alias("ratio_gap")))


def rolling_asof_index(spark: SparkSession, root: str, start: str = "2026-01-01",
                       end: str = "2026-06-30", batch_size: int = BATCH) -> DataFrame:
    """The score each panel would have reported on each day from ``start`` to ``end``.

    Every day ``a`` is a separate fit over the year ending at ``a``. The
    panel is pivoted and filled once per panel, keeping the date each filled
    value came from: a row is a complete row of day ``a`` exactly when every
    feature's source date lies inside ``a``'s window, because a windowed fill
    can only differ from the whole-history fill by having no value at all.
    Each complete row is then copied to the days whose window accepts it
    (at most one year of days), and the index runs keyed by (panel, as_of).
    """
    s, e = as_date(start), as_date(end)
    long, cat = long_frame(spark, root, start=year_start(s), end=e)
    ids = [x.series_id for x in cat.index_series]
    feats = cat.index_features
    wide = A.pivot_series(long, ids).where(F.col("date") <= e)
    w = Window.partitionBy("panel_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    src = [F.last(F.when(F.col(f).isNotNull(), F.struct(F.col("date").alias("d"), F.col(f).alias("v"))),
                  ignorenulls=True).over(w).alias(f"_s{i}") for i, f in enumerate(feats)]
    filled = wide.select("panel_id", "date", *src)
    complete = filled.where(reduce(lambda a, b: a & b, [F.col(f"_s{i}").isNotNull() for i in range(len(feats))]))
    rows = complete.select("panel_id", "date", *[F.col(f"_s{i}.v").alias(f) for i, f in enumerate(feats)],
                           F.least(*[F.col(f"_s{i}.d") for i in range(len(feats))]).alias("oldest"))
    first, last = F.greatest("date", s), F.least(last_as_of(F.col("oldest")), e)
    keys = ("panel_id", "as_of")
    # The fill leaves rows hashed by panel alone, which already satisfies a
    # (panel, as_of) grouping; without a fresh exchange every fit of a busy
    # panel would run in that panel's one task.
    panel = (rows.where(first <= last).withColumn("as_of", F.explode(F.sequence(first, last)))
             .select(*keys, "date", *feats)
             .repartition(*keys))
    scored = S.composite_index(panel, feats, keys, batch_size=batch_size)
    return latest_rows(scored, keys).select("panel_id", "as_of", "date", "score", "pc1", "pc2")


def realtime_index(spark: SparkSession, root: str, start: str = "2026-01-01", end: str = "2026-06-30",
                   batch_size: int = BATCH) -> DataFrame:
    """The score each panel really showed on each day from ``start`` to ``end``, from what had arrived by then.

    A value has two times: the date it belongs to, and the days on which it was the one known. A date's row of values
    changes only when something arrives for it, so each version of the row is kept once, with the days that it was part
    of. Days of a panel with the same rows, weekends for instance, are fitted once; rows are copied to those fits only.
    """
    s, e = as_date(start), as_date(end)
    t = Tables(spark, root)
    cat = Catalog(t.indicator_catalog)
    ids, feats = [x.series_id for x in cat.index_series], cat.index_features
    inside = F.col("obs_date").between(year_start(s), e)
    feed = V.values_by_arrival(t.observations.where(inside)).select(
        "panel_id", "series_id", F.col("obs_date").alias("date"), "since", usable_number("value").alias("value"))
    so_far = Window.partitionBy("panel_id", "date").orderBy("since").rowsBetween(Window.unboundedPreceding, 0)
    news = (N.economic_records(t.tone_records.withColumn("since", utc_date("ingested_at")), year_start(s), e, ("since",))
            .groupBy("panel_id", "date", "since").agg(F.sum("tv").alias("tv"), F.sum("vol").alias("vol"))
            .select("panel_id", F.lit(cat.tone_series_id).alias("series_id"), "date", "since",
                    N.tone_from_sums(F.sum("tv").over(so_far), F.sum("vol").over(so_far)).alias("value")))
    checkpoint_root(spark)
    shown = V.rows_by_arrival(feed.unionByName(news), ids).select(
        "panel_id", "date", *feats, F.greatest("since", "date", s).alias("first"),
        F.least(F.date_sub("until", 1), last_as_of(F.col("date")), e).alias("last"))  # a NULL until is skipped
    shown = shown.where("first <= last").checkpoint()
    days = V.days_alike(shown, feats)
    fits = days.where("as_of = like").groupBy("panel_id").agg(F.collect_list("as_of").alias("fits"))
    keys = ("panel_id", "as_of")
    fitted = (shown.join(fits, "panel_id")
              .withColumn("as_of", F.explode(F.filter("fits", lambda day: day.between(F.col("first"), F.col("last")))))
              .select(*keys, "date", *feats)
              .repartition(*keys))  # else a panel's fits would all run in the task that holds the panel
    panel = A.align_panel(fitted, ids, e, keys, windowed=False, pivoted=True)
    scored = latest_rows(S.composite_index(panel, feats, keys, batch_size=batch_size), keys)
    return (days.join(scored.withColumnRenamed("as_of", "like"), ["panel_id", "like"])
            .select("panel_id", "as_of", "date", "score", "pc1", "pc2"))


def rolling_window_index(spark: SparkSession, root: str, window: int = 252) -> DataFrame:
    """Every day of a panel's whole history scored from the ``window`` rows up to it, so that no score uses later data."""
    long, cat = long_frame(spark, root)
    feats = cat.index_features
    filled = A.forward_fill(A.pivot_series(long, [s.series_id for s in cat.index_series]), feats)
    return rolling_index(A.complete_cases(filled, feats), feats, window, BATCH)


def global_index(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    """One index for all panels together, from every feature of every panel at once.

    A feature is a series of a panel on each of the ``days`` up to ``as_of``. The fit sees the days' products with each
    other, added up over all features; only those and the scores, as many as there are days, come to the driver.
    """
    checkpoint_root(spark)
    long, cat = long_frame(spark, root, end=as_of)
    end = as_date(as_of)
    place = F.create_map(*(F.lit(x) for s in cat.index_series for x in (s.series_id, s.position)))[F.col("series_id")]
    # What was known before the first day counts as that day's value.
    day = F.greatest(F.datediff("date", F.date_sub(end, days - 1)), F.lit(0))
    points = (long.where(place.isNotNull()).groupBy(F.struct("panel_id", place.alias("position")).alias("key"), day.alias("day"))
              .agg(F.max(F.struct("date", "value"))["value"].alias("value"))
              .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("day", "value"))).alias("points")))
    columns = W.standardized_columns(points, days).checkpoint()
    features, fit = columns.count(), None
    if features > 1:
        fit = W.fold_rows(W.summed_products(columns, "z", days), BATCH)
    rows = [(i, features, None, None, None) for i in range(days)]
    if fit:
        scores = fit[1] * W.loading_signs(columns, fit[0])
        rows = [(i, features, *map(float, x)) for i, x in enumerate(np.column_stack([scores @ fit[2], scores]))]
    scored = spark.createDataFrame(rows, "i int, features bigint, raw double, pc1 double, pc2 double")
    return (S.minmax_scale(scored.withColumn("all", F.lit(0)), keys=("all",))
            .select(F.date_add(F.date_sub(end, days - 1), F.col("i")).alias("date"), "features", "score", "pc1", "pc2"))


# -- result SQL (DuckDB, tables as views) ---------------------------------

_ALIGNED = f"WITH {CURRENT_CTE}, {DAILY_TONE_CTE}, {long_cte()}, {aligned_cte('2026-06-30')}"

COLUMN_STATS_SQL = _ALIGNED + "\n" + "\nUNION ALL\n".join(
    f"SELECT panel_id, '{f}' AS feature, count(*) AS n, avg({f}) AS mean, stddev_pop({f}) AS sd, "
    f"min({f}) AS min, max({f}) AS max FROM aligned_t GROUP BY panel_id" for f in FEATURES)

STANDARDIZE_SQL = _ALIGNED + """
SELECT panel_id, date, """ + ",\n       ".join(
    f"CASE WHEN min({f}) OVER w = max({f}) OVER w THEN 0.0 "
    f"ELSE ({f} - avg({f}) OVER w) / stddev_pop({f}) OVER w END AS {f}" for f in FEATURES) + """
FROM aligned_t WINDOW w AS (PARTITION BY panel_id)"""

FEATURE_CORRELATION_SQL = _ALIGNED + "\n" + "\nUNION ALL\n".join(
    f"SELECT panel_id, '{a}' AS feature_a, '{b}' AS feature_b, "
    f"CASE WHEN min({a}) = max({a}) OR min({b}) = max({b}) THEN NULL "
    f"{'ELSE 1.0' if a == b else f'ELSE corr({a}, {b})'} END AS corr FROM aligned_t GROUP BY panel_id"
    for a in FEATURES for b in FEATURES)
