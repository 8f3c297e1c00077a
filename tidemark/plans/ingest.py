"""Jobs over landed API responses: verdicts, cleaning, landing and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import payloads as P
from tidemark.plans.sql_common import is_numeric, iso, num, usable
from tidemark.sources.responses import landed_payloads
from tidemark.sources.tables import Tables


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return landed_payloads(spark, root)


def payload_landing(spark: SparkSession, root: str) -> DataFrame:
    """Typed long table of observation records of every parsable payload."""
    return P.landed_records(_payloads(spark, root))


def payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Payloads that yield no record, with their verdict."""
    return P.quarantine(_payloads(spark, root))


def payload_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per payload, judged on its run's lookback window."""
    return P.payload_verdicts(_payloads(spark, root), Tables(spark, root).fetch_runs)


def latest_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The payload that counts per run and series: the last attempt."""
    return P.latest_payloads(_payloads(spark, root).select("payload_id", "run_id", "series_id", "fetched_at", "status"))


def clean_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Records cleaned the lenient way of the index path."""
    return P.clean_lenient(_payloads(spark, root))


def clean_strict(spark: SparkSession, root: str) -> DataFrame:
    """Records cleaned the strict way of the snapshot path."""
    return P.clean_strict(_payloads(spark, root))


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    """Record date text as DATE, flagging text that is not an ISO date."""
    return P.parse_dates(_payloads(spark, root))


def duplicate_observations(spark: SparkSession, root: str) -> DataFrame:
    """Dates given several values inside one payload."""
    return P.duplicate_observations(P.clean_lenient(_payloads(spark, root)))


def cleaning_policy_diff(spark: SparkSession, root: str) -> DataFrame:
    """Lenient against strict cleaning, payload by payload."""
    return P.cleaning_policy_diff(_payloads(spark, root))


def payload_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Declared record counts against actual array lengths."""
    return P.payload_count_check(_payloads(spark, root))


# -- result SQL (DuckDB, tables as views) ---------------------------------

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"


def _payload_ctes() -> str:
    dot = "(vtype = 'VARCHAR' AND vtext = '.')"
    kind_ok = f"(vtype = 'VARCHAR' OR vtype IN {_NUMBER_TYPES})"
    return f"""
parsed AS (
  SELECT p.*, body IS NOT NULL AND json_valid(body) AS valid,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
              THEN coalesce(json_type(body, '$.observations') = 'ARRAY', false) ELSE false END AS has_array
  FROM payloads p),
rec AS (
  SELECT p.payload_id, p.run_id, p.panel_id, p.series_id, CAST(e.key AS INTEGER) AS pos,
         e.type = 'OBJECT' AS is_obj,
         json_type(e.value, '$.value') AS vtype,
         json_extract_string(e.value, '$.value') AS vtext,
         json_type(e.value, '$.date') AS dtype,
         json_extract_string(e.value, '$.date') AS date_text
  FROM parsed p, json_each(CASE WHEN p.status = 200 AND p.has_array THEN p.body END, '$.observations') e),
rec2 AS (
  SELECT *,
    (NOT is_obj OR (NOT {dot} AND (vtype IS NULL OR NOT {kind_ok} OR dtype IS NULL OR dtype = 'NULL'))) AS malformed,
    (is_obj AND NOT {dot} AND {kind_ok} AND {is_numeric('vtext')}) AS strict_keep,
    (is_obj AND date_text IS NOT NULL AND {kind_ok} AND {usable('vtext')} IS NOT NULL) AS lenient_keep,
    {iso('date_text')} AS d
  FROM rec)"""


def _verdict_sql(with_window: bool) -> str:
    win = ("win AS (SELECT run_id, as_of - lookback_days AS ws, as_of AS we FROM fetch_runs),"
           if with_window else "win AS (SELECT NULL::BIGINT AS run_id, NULL::DATE AS ws, NULL::DATE AS we),")
    return f"""WITH {_payload_ctes()},
{win}
agg AS (
  SELECT r.payload_id, bool_or(malformed) AS malformed,
         count(*) FILTER (WHERE strict_keep AND (d IS NULL OR w.ws IS NULL OR d BETWEEN w.ws AND w.we)) AS kept
  FROM rec2 r LEFT JOIN win w ON r.run_id = w.run_id GROUP BY r.payload_id),
v AS (
  SELECT p.payload_id, p.run_id, p.series_id,
    CASE WHEN p.status <> 200 THEN 'http_error'
         WHEN NOT p.valid THEN 'bad_json'
         WHEN NOT p.has_array THEN 'missing_observations'
         WHEN coalesce(a.malformed, false) THEN 'malformed_record'
         WHEN coalesce(a.kept, 0) = 0 THEN 'empty'
         ELSE 'ok' END AS verdict, a.kept
  FROM parsed p LEFT JOIN agg a USING (payload_id))
SELECT payload_id, run_id, series_id, verdict, CASE WHEN verdict = 'ok' THEN kept ELSE 0 END AS kept FROM v"""


PAYLOAD_VERDICTS_SQL = _verdict_sql(True)

PAYLOAD_VERDICTS_NO_LOOKBACK_SQL = _verdict_sql(False)

LATEST_PAYLOADS_SQL = """
SELECT run_id, series_id, payload_id, status, attempts FROM (
  SELECT run_id, series_id, payload_id, status,
         row_number() OVER (PARTITION BY run_id, series_id ORDER BY fetched_at DESC, payload_id ASC) AS rn,
         count(*) OVER (PARTITION BY run_id, series_id) AS attempts
  FROM payloads) WHERE rn = 1"""

PAYLOAD_LANDING_SQL = f"""WITH {_payload_ctes()}
SELECT payload_id, run_id, panel_id, series_id, pos, date_text,
       CASE WHEN vtype IS NULL OR vtype = 'NULL' THEN NULL ELSE vtext END AS value_text
FROM rec2"""


def _lenient_sql() -> str:
    return f"""WITH {_payload_ctes()},
void AS (SELECT payload_id FROM rec2 WHERE lenient_keep AND d IS NULL GROUP BY payload_id)
SELECT payload_id, pos, series_id, d AS date, {usable('vtext')} AS value
FROM rec2 WHERE lenient_keep AND payload_id NOT IN (SELECT payload_id FROM void)"""


CLEAN_LENIENT_SQL = _lenient_sql()


def _strict_sql() -> str:
    return f"""WITH {_payload_ctes()},
bad AS (SELECT payload_id FROM rec2 WHERE malformed GROUP BY payload_id)
SELECT payload_id, pos, series_id, date_text AS d, {num('vtext')} AS v
FROM rec2 WHERE strict_keep AND payload_id NOT IN (SELECT payload_id FROM bad)"""


CLEAN_STRICT_SQL = _strict_sql()

PARSE_DATES_SQL = f"""WITH {_payload_ctes()}
SELECT payload_id, pos, date_text, d AS date, d IS NOT NULL AS valid FROM rec2 WHERE date_text IS NOT NULL"""

DUPLICATE_OBSERVATIONS_SQL = f"""WITH lenient AS ({CLEAN_LENIENT_SQL})
SELECT payload_id, series_id, date, count(*) AS n, min(value) AS min_value, max(value) AS max_value,
       count(DISTINCT value) AS distinct_values
FROM lenient GROUP BY payload_id, series_id, date HAVING count(*) > 1"""


def _policy_sql() -> str:
    return f"""WITH {_payload_ctes()},
per AS (
  SELECT payload_id, any_value(series_id) AS series_id, count(*) AS records,
         bool_or(lenient_keep AND d IS NULL) AS voided,
         count(*) FILTER (WHERE lenient_keep) AS lenient_n,
         bool_or(malformed) AS malformed,
         count(*) FILTER (WHERE strict_keep) AS strict_n,
         count(*) FILTER (WHERE strict_keep AND isnan({num('vtext')})) AS nan_n
  FROM rec2 GROUP BY payload_id)
SELECT p.payload_id, p.series_id, coalesce(per.records, 0) AS records,
       CASE WHEN coalesce(per.voided, false) THEN 0 ELSE coalesce(per.lenient_n, 0) END AS lenient,
       CASE WHEN coalesce(per.malformed, false) THEN 0 ELSE coalesce(per.strict_n, 0) END AS strict,
       CASE WHEN coalesce(per.malformed, false) THEN 0 ELSE coalesce(per.nan_n, 0) END AS nan_kept,
       CASE WHEN coalesce(per.malformed, false) THEN 'malformed_record'
            WHEN coalesce(per.strict_n, 0) = 0 THEN 'empty' ELSE 'ok' END AS verdict
FROM parsed p LEFT JOIN per USING (payload_id) WHERE p.status = 200 AND p.has_array"""


CLEANING_POLICY_DIFF_SQL = _policy_sql()

PAYLOAD_COUNT_CHECK_SQL = """
SELECT payload_id, series_id,
       CASE WHEN json_type(body, '$.count') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.count') AS BIGINT) END AS declared,
       json_array_length(body, '$.observations') AS records,
       CASE WHEN json_type(body, '$.count') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(body, '$.count') AS BIGINT) = json_array_length(body, '$.observations') END AS matches,
       octet_length(encode(body)) AS bytes
FROM payloads
WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_type(body, '$.observations') = 'ARRAY'"""
