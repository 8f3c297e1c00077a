"""Shared fragments of the SQL that states query results, run on DuckDB by the tests.

Each query module states, beside its Spark code, a plain SQL statement of
what the query returns over the tables registered as views under their own
names. The statements are written independently of the DataFrame code, so
the tests compare two separate derivations of the same result.
"""

# Trimmed text that is a signed decimal with optional exponent, or nan / inf / infinity.
NUMERIC_RE = r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))"


def is_numeric(x: str) -> str:
    return f"coalesce(regexp_full_match(trim({x}), '{NUMERIC_RE}'), false)"


def num(x: str) -> str:
    return f"(CASE WHEN {is_numeric(x)} THEN CAST(trim({x}) AS DOUBLE) END)"


def usable(x: str) -> str:
    """The number of numeric text unless it is NaN."""
    return f"(CASE WHEN {is_numeric(x)} AND NOT isnan(CAST(trim({x}) AS DOUBLE)) THEN CAST(trim({x}) AS DOUBLE) END)"


def iso(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)"


def year_back(d: str, years: int = 1) -> str:
    """``d`` moved back whole years, clamped to the month's last day (DuckDB does the clamp)."""
    return f"CAST(({d} - INTERVAL {12 * years} MONTH) AS DATE)"


# The current table: per key the latest realtime_start, then loaded_at, then greater text.
CURRENT_CTE = """
current_t AS (
  SELECT panel_id, series_id, obs_date, trim(value) AS value, realtime_start, loaded_at,
         CAST(vintages AS INTEGER) AS vintages
  FROM (
    SELECT *, row_number() OVER (PARTITION BY panel_id, series_id, obs_date
                                 ORDER BY realtime_start DESC, loaded_at DESC, value DESC NULLS LAST) AS rn,
           count(DISTINCT realtime_start) OVER (PARTITION BY panel_id, series_id, obs_date) AS vintages
    FROM observations WHERE obs_date IS NOT NULL) x
  WHERE rn = 1)"""

# Daily volume-weighted tone of economic records, each record counted once.
DAILY_TONE_CTE = """
econ AS (
  SELECT DISTINCT record_id, panel_id, CAST(timezone('UTC', published_at) AS DATE) AS date, source,
         CASE WHEN tone IS NOT NULL AND volume IS NOT NULL THEN tone * volume END AS tv,
         CASE WHEN tone IS NOT NULL AND volume IS NOT NULL THEN volume END AS vol
  FROM tone_records
  WHERE list_bool_or(list_transform(string_split(themes, ';'), lambda c: starts_with(c, 'ECON_')))),
daily_t AS (
  SELECT panel_id, date, CASE WHEN sum(vol) <> 0 THEN sum(tv) / sum(vol) END AS tone, count(*) AS records
  FROM econ GROUP BY panel_id, date)"""


def long_cte(catalog_tone: str = "'TONE_ECON'") -> str:
    """``long_t``: current usable feed values of every series plus daily tone."""
    return f"""
long_t AS (
  SELECT panel_id, series_id, obs_date AS date, {usable('value')} AS value
  FROM current_t WHERE {usable('value')} IS NOT NULL
  UNION ALL
  SELECT panel_id, (SELECT series_id FROM indicator_catalog WHERE origin = 'tone') AS series_id, date, tone AS value
  FROM daily_t WHERE tone IS NOT NULL)"""


FEATURES = ("sprd_10_2", "repo_on", "cb_assets", "jobless_init", "tone_econ")


def pivot_cols(src: str = "") -> str:
    p = f"{src}." if src else ""
    return ",\n         ".join(f"max(CASE WHEN {p}series_id = upper('{f}') THEN {p}value END) AS {f}" for f in FEATURES)


def fill_cols(order: str = "date", part: str = "panel_id") -> str:
    return ",\n         ".join(
        f"last_value({f} IGNORE NULLS) OVER (PARTITION BY {part} ORDER BY {order} "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {f}" for f in FEATURES)


def all_present() -> str:
    return " AND ".join(f"{f} IS NOT NULL" for f in FEATURES)


def aligned_cte(as_of: str) -> str:
    """``aligned_t``: the observed-date panel for the year ending at ``as_of``."""
    a = f"DATE '{as_of}'"
    return f"""
win_t AS (SELECT * FROM long_t WHERE date BETWEEN {year_back(a)} AND {a}),
piv_t AS (SELECT panel_id, date,
         {pivot_cols()}
  FROM win_t GROUP BY panel_id, date),
fill_t AS (SELECT panel_id, date,
         {fill_cols()}
  FROM piv_t),
aligned_t AS (SELECT * FROM fill_t WHERE {all_present()})"""
