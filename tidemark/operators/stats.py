"""Standardizing aligned panels, fitting components and scoring the index.

Per-panel statistics are window aggregates over ``keys``, so after the
alignment's shuffle every step here (z-scores, batch numbering, batch
summaries, the model fit, the projection and the 0-100 rescale) reuses the
same hash partitioning and adds no exchange. Where the steps are called one
by one, only batch summaries cross into Python, for the eigen-decomposition.
``composite_index`` needs none of their results, and takes all of them in one
pass over the sorted rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import cloudpickle

from tidemark.operators import pca_fold

# Ship the fold with the task instead of requiring the package on every worker.
cloudpickle.register_pickle_by_value(pca_fold)

PANEL = ("panel_id",)
MODEL_FIELDS = [
    T.StructField("n", T.LongType()),
    T.StructField("mean", T.ArrayType(T.DoubleType())),
    T.StructField("components", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("ratio", T.ArrayType(T.DoubleType())),
]


def _finite(c: Column) -> Column:
    return F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False))


def column_stats(panel: DataFrame, features: Sequence[str], keys: Sequence[str] = PANEL) -> DataFrame:
    """Per panel and feature: n, mean, population sd, min and max."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(features):
        aggs += [F.avg(f).alias(f"mean{i}"), F.stddev_pop(f).alias(f"sd{i}"),
                 F.min(f).alias(f"min{i}"), F.max(f).alias(f"max{i}")]
    per = panel.groupBy(*keys).agg(*aggs)
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"mean{i}").alias("mean"),
                                 F.col(f"sd{i}").alias("sd"), F.col(f"min{i}").alias("min"),
                                 F.col(f"max{i}").alias("max")) for i, f in enumerate(features)])
    return (per.select(*keys, "n", F.inline(entries))
            .select(*keys, "feature", "n", "mean", "sd", "min", "max"))


def standardize(panel: DataFrame, features: Sequence[str], keys: Sequence[str] = PANEL) -> DataFrame:
    """Whole-sample z-scores per panel with population deviation.

    A constant feature becomes 0; a feature with an infinite value becomes
    NULL, since its mean and deviation are undefined. Each panel statistic
    is one window aggregate, computed once and then referenced.
    """
    w = Window.partitionBy(*keys)
    stats = {}
    for i, f in enumerate(features):
        stats.update({f"_m{i}": F.avg(f).over(w), f"_s{i}": F.stddev_pop(f).over(w),
                      f"_l{i}": F.min(f).over(w), f"_h{i}": F.max(f).over(w)})
    with_stats = panel.select("*", *[c.alias(n) for n, c in stats.items()])
    cols = {}
    for i, f in enumerate(features):
        x, mean, sd = F.col(f), F.col(f"_m{i}"), F.col(f"_s{i}")
        cols[f] = (F.when(~_finite(mean) | ~_finite(sd), F.lit(None).cast("double"))
                   .when(F.col(f"_l{i}") == F.col(f"_h{i}"), F.lit(0.0))
                   .otherwise((x - mean) / sd))
    return with_stats.withColumns(cols).drop(*stats)


def with_batches(z: DataFrame, keys: Sequence[str] = PANEL, batch_size: int | None = 30,
                 k: int = 2) -> DataFrame:
    """Number each panel's rows by date and cut them into batches.

    Row ``i`` of ``N`` goes to batch ``min(i div b, max((N - k) div b, 0))``,
    so a tail shorter than ``k`` rows joins the previous batch.
    ``batch_size=None`` puts every row in batch 0 (exact PCA).
    """
    if batch_size is None:
        return z.withColumn("batch", F.lit(0))
    if batch_size < k:
        raise ValueError("batch_size must be at least the number of components")
    i = F.row_number().over(Window.partitionBy(*keys).orderBy("date")) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    b = F.lit(batch_size)
    return z.withColumn("batch", F.least(F.floor(i / b), F.greatest(F.floor((n - k) / b), F.lit(0))).cast("int"))


def batch_summaries(z: DataFrame, features: Sequence[str], keys: Sequence[str] = PANEL,
                    batch_size: int | None = 30, k: int = 2) -> DataFrame:
    """Per panel and batch: row count, feature means and the scatter matrix."""
    d = len(features)
    aggs = [F.count(F.lit(1)).alias("m")] + [F.avg(f).alias(f"u{i}") for i, f in enumerate(features)]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.covar_pop(features[i], features[j]).alias(f"c{i}_{j}"))
    per = with_batches(z, keys, batch_size, k).groupBy(*keys, "batch").agg(*aggs)
    m = F.col("m")

    def cell(i: int, j: int) -> Column:
        a, b = min(i, j), max(i, j)
        return m * F.col(f"c{a}_{b}")

    return per.select(
        *keys, "batch", "m",
        F.array(*[F.col(f"u{i}") for i in range(d)]).alias("mean"),
        F.array(*[F.array(*[cell(i, j) for j in range(d)]) for i in range(d)]).alias("scatter"))


def fit_components(summaries: DataFrame, keys: Sequence[str] = PANEL, k: int = 2) -> DataFrame:
    """Fold each panel's batch summaries into its model (one row per panel).

    Columns: ``keys``, ``n``, ``mean``, ``components`` (k rows, largest
    eigenvalue first, each signed so its largest-magnitude loading is
    positive) and ``ratio`` (eigenvalue over the total sum of squares).
    Degenerate panels keep ``n`` with NULL model fields.

    A panel's summaries are gathered into one array (one entry per batch of
    rows, so bounded by the panel's calendar), on the partitioning the
    summaries already have; an Arrow-batched pandas UDF then folds
    thousands of panels per call.
    """
    model_type = T.StructType(MODEL_FIELDS)
    fold_udf = F.pandas_udf(lambda b: pca_fold.fold_series(b, k), returnType=model_type)
    packed = (summaries.groupBy(*keys)
              .agg(F.collect_list(F.struct("batch", "m", "mean", "scatter")).alias("b")))
    return packed.select(*keys, fold_udf("b").alias("model")).select(*keys, "model.*")


def project(z: DataFrame, model: DataFrame, features: Sequence[str], keys: Sequence[str] = PANEL,
            k: int = 2) -> DataFrame:
    """Centred projections ``pc1..pck`` of every row on its panel's final components."""
    j = z.join(model, list(keys), "left")
    pcs = {}
    for c in range(k):
        terms = [(F.col(f) - F.col("mean")[i]) * F.col("components")[c][i] for i, f in enumerate(features)]
        pcs[f"pc{c + 1}"] = sum(terms[1:], terms[0])
    return j.withColumns(pcs)


def weighted_index(scored: DataFrame, k: int = 2) -> DataFrame:
    """``raw = ratio[1] * pc1 + ratio[2] * pc2``; weights are not rescaled."""
    terms = [F.col("ratio")[c] * F.col(f"pc{c + 1}") for c in range(k)]
    return scored.withColumn("raw", sum(terms[1:], terms[0]))


def minmax_scale(df: DataFrame, col: str = "raw", keys: Sequence[str] = PANEL,
                 lo: float = 0.0, hi: float = 100.0, out: str = "score") -> DataFrame:
    """Rescale ``col`` to [lo, hi] over each panel; NULL when it has no range."""
    w = Window.partitionBy(*keys)
    ranged = df.select("*", F.min(col).over(w).alias("_lo"), F.max(col).over(w).alias("_hi"))
    mn, mx = F.col("_lo"), F.col("_hi")
    scaled = F.when(mx != mn, F.lit(hi - lo) * (F.col(col) - mn) / (mx - mn) + F.lit(lo))
    return ranged.withColumn(out, scaled).drop("_lo", "_hi")


def contributions(scored: DataFrame, features: Sequence[str], labels: Sequence[str], keys: Sequence[str] = PANEL,
                  k: int = 2) -> DataFrame:
    """Index points that each feature adds to every score, and how they changed since the panel's previous date.

    ``scored`` comes from ``weighted_index``; ``labels`` name the features in the result's ``series_id``. A date's
    points add up to its score, less the part of the scale that lies below a raw index of zero. Both columns are NULL
    where the raw index has no range.
    """
    whole, by_date = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("date")
    ranged = scored.withColumn("_range", F.max("raw").over(whole) - F.min("raw").over(whole))
    points = {}
    for i, f in enumerate(features):
        load = sum((F.col("ratio")[c] * F.col("components")[c][i] for c in range(1, k)),
                   F.col("ratio")[0] * F.col("components")[0][i])
        points[f"_p{i}"] = F.when(F.col("_range") != 0, 100 * load * (F.col(f) - F.col("mean")[i]) / F.col("_range"))
    ranged = ranged.withColumns(points)
    entries = F.array(*(F.struct(F.lit(label).alias("series_id"), F.col(p).alias("points"),
                                 (F.col(p) - F.lag(p).over(by_date)).alias("change"))
                        for label, p in zip(labels, points, strict=True)))
    return ranged.select(*keys, "date", entries.alias("_entries")).select(*keys, "date", F.inline("_entries"))


def fit_model(panel: DataFrame, features: Sequence[str], keys: Sequence[str] = PANEL,
              batch_size: int | None = 30, k: int = 2) -> tuple[DataFrame, DataFrame]:
    """Standardize a panel and fit its model; returns ``(z, model)``."""
    z = standardize(panel, features, keys)
    return z, fit_components(batch_summaries(z, features, keys, batch_size, k), keys, k)


def composite_index(panel: DataFrame, features: Sequence[str], keys: Sequence[str] = PANEL,
                    batch_size: int | None = 30, k: int = 2) -> DataFrame:
    """Aligned panel to a 0-100 composite score with component scores.

    z-score, incremental components over date-ordered batches
    (``batch_size=None`` for exact components), centred projections, the
    variance-weighted raw index and its per-panel 0-100 rescale. Returns
    ``keys``, ``date``, ``score``, ``pc1``, ``pc2`` and ``raw``.

    Spark sorts each panel's rows by date; tasks then score them as they
    stream by, so memory does not grow with the number of panels.
    """
    if batch_size is not None and batch_size < k:
        raise ValueError("batch_size must be at least the number of components")
    features = list(features)
    row = F.row_number().over(Window.partitionBy(*keys).orderBy("date"))
    rows = panel.select(*keys, "date", *(F.col(f).cast("double").alias(f) for f in features), row.alias("_row"))
    out = T.StructType([rows.schema[c] for c in (*keys, "date")])
    for c in ("score", *(f"pc{i + 1}" for i in range(k)), "raw"):
        out = out.add(c, "double")
    return rows.mapInArrow(lambda batches: pca_fold.score_sorted(batches, features, batch_size, k), out)


def feature_correlation(panel: DataFrame, features: Sequence[str], keys: Sequence[str] = PANEL) -> DataFrame:
    """Pearson correlation of every ordered feature pair per panel.

    1 on the diagonal when the feature varies; NULL when either is constant.
    Each unordered pair is computed once and mirrored.
    """
    d = len(features)
    aggs = [(F.min(f) == F.max(f)).alias(f"k{i}") for i, f in enumerate(features)]
    for i in range(d):
        for j in range(i + 1, d):
            aggs.append(F.corr(features[i], features[j]).alias(f"r{i}_{j}"))
    per = panel.groupBy(*keys).agg(*aggs)

    def value(i: int, j: int) -> Column:
        const = F.col(f"k{i}") | F.col(f"k{j}")
        r = F.lit(1.0) if i == j else F.col(f"r{min(i, j)}_{max(i, j)}")
        return F.when(~const, F.nanvl(r, F.lit(None).cast("double")))

    entries = F.array(*[F.struct(F.lit(features[i]).alias("feature_a"), F.lit(features[j]).alias("feature_b"),
                                 value(i, j).alias("corr")) for i in range(d) for j in range(d)])
    return per.select(*keys, F.inline(entries))
