"""Validating and cleaning landed API responses.

Two cleaning policies exist because the index and the snapshot jobs read the
same responses differently:

* lenient (index path): keep records whose value is a number other than NaN
  and whose date is present; a payload with any such record whose date is
  not an ISO date contributes nothing.
* strict (snapshot path): skip ``'.'`` and unparsable text, keep NaN,
  infinities, duplicates and payload order; a payload with a malformed
  record fails as a whole.

Every payload-level fact (verdict, kept count, cleaned arrays) is computed
with array functions on the payload's own row, so none of it needs a shuffle;
records are exploded to rows only where rows are the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import iso_date
from tidemark.functions.numeric import is_numeric_text, numeric_value, usable_number
from tidemark.sources.payloads import parse_bodies

VERDICTS = ("http_error", "bad_json", "missing_observations", "malformed_record", "empty", "ok")
PAYLOAD_KEYS = ["payload_id", "run_id", "panel_id", "series_id"]


# -- record predicates (r is one RECORD_SCHEMA struct) -----------------------

def _not_dot(r: Column) -> Column:
    return ~((r["value_kind"] == "text") & (r["value_text"] == "."))


def _malformed(r: Column) -> Column:
    bad_value = r["value_kind"].isin("missing", "other")
    return ~r["is_object"] | (_not_dot(r) & (bad_value | r["date_text"].isNull()))


def _strict_keep(r: Column) -> Column:
    return r["is_object"] & _not_dot(r) & is_numeric_text(r["value_text"])


def _lenient_keep(r: Column) -> Column:
    return (r["is_object"] & r["date_text"].isNotNull()
            & usable_number(r["value_text"]).isNotNull())


def payload_checks(payloads: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One slim row per payload with everything validation needs, body dropped.

    Columns: the payload keys, ``fetched_at``, ``status``, ``stage`` (the
    verdict before the date window: one of ``VERDICTS``, with ``ok`` meaning
    at least one strictly kept record exists regardless of its date),
    ``records`` (array length, NULL without an array) and
    ``strict_records``, the strictly kept records as ``{d, v, date}`` in
    payload order (``date`` is NULL when the text is not an ISO date). The
    body is parsed once; columns a query does not use are pruned. ``carry``
    names further payload columns to keep.
    """
    p = parse_bodies(payloads)
    recs = F.col("records")
    kept = F.filter(recs, _strict_keep)
    stage = (F.when(F.col("status") != 200, "http_error")
             .when(~F.col("json_valid"), "bad_json")
             .when(recs.isNull(), "missing_observations")
             .when(F.exists(recs, _malformed), "malformed_record")
             .when(F.size(kept) == 0, "empty")
             .otherwise("ok"))
    strict = F.transform(kept, lambda r: F.struct(
        r["date_text"].alias("d"), numeric_value(r["value_text"]).alias("v"),
        iso_date(r["date_text"]).alias("date")))
    return p.select(
        *PAYLOAD_KEYS, "fetched_at", "status", *carry,
        stage.alias("stage"),
        F.when(recs.isNotNull(), F.size(recs)).alias("records"),
        strict.alias("strict_records"),
    )


def _in_window(r: Column, start: Column, end: Column) -> Column:
    return r["date"].isNull() | start.isNull() | end.isNull() | r["date"].between(start, end)


def run_windows(runs: DataFrame) -> DataFrame:
    """Per run, the inclusive date window its payloads are judged on."""
    return runs.select(
        "run_id",
        F.date_sub("as_of", F.col("lookback_days")).alias("window_start"),
        F.col("as_of").alias("window_end"),
    )


def judge(checks: DataFrame, windows: DataFrame | None) -> DataFrame:
    """Final verdict and kept count of each payload, with or without run windows.

    ``windows`` (from ``run_windows``) restricts kept records to the run's
    lookback; records whose date text is not a date are always kept. With
    ``windows=None`` there is no lookback.
    """
    if windows is not None:
        checks = checks.join(windows, "run_id", "left")
    else:
        checks = (checks.withColumn("window_start", F.lit(None).cast("date"))
                  .withColumn("window_end", F.lit(None).cast("date")))
    start, end = F.col("window_start"), F.col("window_end")
    kept = F.size(F.filter("strict_records", lambda r: _in_window(r, start, end)))
    verdict = F.when((F.col("stage") == "ok") & (kept == 0), "empty").otherwise(F.col("stage"))
    return (checks
            .withColumn("verdict", verdict)
            .withColumn("kept", F.when(verdict == "ok", kept).otherwise(0).cast("long")))


def payload_verdicts(payloads: DataFrame, runs: DataFrame | None) -> DataFrame:
    """One verdict per payload: the first failure kind in ``VERDICTS`` order, else ``ok``.

    ``kept`` counts the strictly kept records inside the run's lookback
    window, 0 unless the verdict is ``ok``. Pass ``runs=None`` to judge
    without a lookback.
    """
    windows = run_windows(runs) if runs is not None else None
    return judge(payload_checks(payloads), windows).select(
        "payload_id", "run_id", "series_id", "verdict", "kept")


def landing_report(payloads: DataFrame, runs: DataFrame) -> DataFrame:
    """What landing makes of each payload: a digest of its body, its verdict, and how many records it yields."""
    checks = payload_checks(payloads.withColumn("digest", F.md5("body")), carry=("digest",))
    return judge(checks, run_windows(runs)).select(
        *PAYLOAD_KEYS, "fetched_at", "status", "digest", "verdict", "kept",
        F.when(F.col("status") == 200, F.coalesce("records", F.lit(0))).otherwise(0).cast("long").alias("records"))


def latest_payloads(payloads: DataFrame) -> DataFrame:
    """Per (run, series), the payload that counts: the last fetched.

    Among payloads fetched at the same instant (one response landed twice)
    the smallest id wins. ``attempts`` counts every payload of the pair.
    """
    order = F.struct(F.col("fetched_at"), (-F.col("payload_id")).alias("neg_id"))
    pick = F.max_by(F.struct("payload_id", "status"), order)
    return (payloads.groupBy("run_id", "series_id")
            .agg(pick.alias("p"), F.count(F.lit(1)).alias("attempts"))
            .select("run_id", "series_id", "p.payload_id", "p.status", "attempts"))


# -- record tables ---------------------------------------------------------

def _records(payloads: DataFrame) -> DataFrame:
    """Parsed payloads of status 200 that carry an observations array."""
    return parse_bodies(payloads).where((F.col("status") == 200) & F.col("records").isNotNull())


def landed_records(payloads: DataFrame) -> DataFrame:
    """The typed long table of observation records, uncleaned.

    One row per record of every payload with status 200 and an observations
    array: its 0-based ``pos`` and its date and value as text (NULL when the
    key is absent or JSON null; a JSON number in its shortest text form).
    """
    kind, text = F.col("value_kind"), F.col("value_text")
    shortest = F.regexp_replace(text, r"\.0(?=E|\z)", "")  # 1e3 was read as 1000.0
    return (_records(payloads)
            .select(*PAYLOAD_KEYS, F.inline("records"))
            .select(*PAYLOAD_KEYS, "pos", "date_text",
                    F.when(kind == "number", shortest).when(kind != "missing", text).alias("value_text")))


def quarantine(payloads: DataFrame) -> DataFrame:
    """Payloads that yield no record, with the verdict that explains why."""
    checks = payload_checks(payloads)
    return (judge(checks, None)
            .where((F.col("status") != 200) | (F.coalesce(F.col("records"), F.lit(0)) == 0))
            .select(*PAYLOAD_KEYS, "fetched_at", "status", "verdict"))


def clean_lenient(payloads: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Records the index path uses: numeric, not NaN, with a date.

    A payload in which any such record has a date text that is not an ISO
    date contributes nothing. Duplicate dates stay as separate rows.
    ``carry`` names extra payload columns to keep on every row.
    """
    keep = F.filter("records", _lenient_keep)
    voided = F.exists(keep, lambda r: iso_date(r["date_text"]).isNull())
    return (_records(payloads)
            .select("payload_id", "series_id", *carry, F.when(~voided, keep).alias("keep"))
            .select("payload_id", "series_id", *carry, F.inline("keep"))
            .select("payload_id", "pos", "series_id", *carry,
                    iso_date("date_text").alias("date"),
                    usable_number("value_text").alias("value")))


def _strict_ok(payloads: DataFrame) -> DataFrame:
    return _records(payloads).where(~F.exists("records", _malformed))


def clean_strict(payloads: DataFrame) -> DataFrame:
    """Records the snapshot path keeps, in payload order.

    Only payloads without a malformed record contribute. ``d`` is the date
    text exactly as written; ``v`` the number, NaN and infinities included.
    """
    return (_strict_ok(payloads)
            .select("payload_id", "series_id", F.filter("records", _strict_keep).alias("keep"))
            .select("payload_id", "series_id", F.inline("keep"))
            .select("payload_id", "pos", "series_id",
                    F.col("date_text").alias("d"), numeric_value("value_text").alias("v")))


def parse_dates(payloads: DataFrame) -> DataFrame:
    """Date text of every landed record turned into a DATE, flagging non-ISO text."""
    return (landed_records(payloads)
            .where(F.col("date_text").isNotNull())
            .select("payload_id", "pos", "date_text", iso_date("date_text").alias("date"))
            .withColumn("valid", F.col("date").isNotNull()))


def duplicate_observations(lenient: DataFrame) -> DataFrame:
    """Same-day conflicts inside one payload: dates with several lenient rows.

    Distinct values come from a second, pre-aggregated level, so no
    per-group set is ever collected.
    """
    per_value = (lenient.groupBy("payload_id", "series_id", "date", "value")
                 .agg(F.count(F.lit(1)).alias("c")))
    return (per_value.groupBy("payload_id", "series_id", "date")
            .agg(F.sum("c").alias("n"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"), F.count(F.lit(1)).alias("distinct_values"))
            .where(F.col("n") > 1)
            .select("payload_id", "series_id", "date", "n", "min_value", "max_value", "distinct_values"))


def cleaning_policy_diff(payloads: DataFrame) -> DataFrame:
    """Lenient against strict cleaning, payload by payload, without exploding.

    For every parsed payload: array length, lenient rows (0 when a bad date
    voids it), strict rows (0 when a record is malformed), NaN values the
    strict rule keeps, and the verdict without a lookback.
    """
    recs = F.col("records")
    lenient = F.filter(recs, _lenient_keep)
    lenient_n = F.when(F.exists(lenient, lambda r: iso_date(r["date_text"]).isNull()), 0).otherwise(F.size(lenient))
    strict = F.filter(recs, _strict_keep)
    malformed = F.exists(recs, _malformed)
    strict_n = F.when(malformed, 0).otherwise(F.size(strict))
    nan_n = F.when(malformed, 0).otherwise(
        F.size(F.filter(strict, lambda r: F.isnan(numeric_value(r["value_text"])))))
    verdict = (F.when(malformed, "malformed_record").when(F.size(strict) == 0, "empty").otherwise("ok"))
    return (_records(payloads)
            .select("payload_id", "series_id",
                    F.size(recs).cast("long").alias("records"),
                    lenient_n.cast("long").alias("lenient"),
                    strict_n.cast("long").alias("strict"),
                    nan_n.cast("long").alias("nan_kept"),
                    verdict.alias("verdict")))


def payload_count_check(payloads: DataFrame) -> DataFrame:
    """Declared record count of each parsed payload against its actual records."""
    return (_records(payloads)
            .select("payload_id", "series_id",
                    F.col("declared_count").alias("declared"),
                    F.size("records").cast("long").alias("records"),
                    F.octet_length("body").cast("long").alias("bytes"))
            .withColumn("matches", F.when(F.col("declared").isNotNull(), F.col("declared") == F.col("records")))
            .select("payload_id", "series_id", "declared", "records", "matches", "bytes"))


def nest_series(judged: DataFrame) -> DataFrame:
    """Each ok payload's strictly cleaned records as one ordered ``{d, v}`` array.

    ``judged`` comes from ``judge`` with run windows. Records keep payload
    order; only those whose date text is not an ISO date or lies inside the
    run's window remain. Duplicate dates stay; NaN stays NaN.
    """
    start, end = F.col("window_start"), F.col("window_end")
    series = F.transform(F.filter("strict_records", lambda r: _in_window(r, start, end)),
                         lambda r: F.struct(r["d"].alias("d"), r["v"].alias("v")))
    return (judged.where(F.col("verdict") == "ok")
            .select("payload_id", "run_id", "panel_id", "series_id", series.alias("series")))
