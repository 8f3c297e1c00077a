"""Feed and news reports on a few made-up rows, against values worked out by hand."""

import datetime as dt

import pytest

from tidemark.operators import align as A
from tidemark.operators import tone as N
from tidemark.operators import vintages as V
from tidemark.sources.tables import OBSERVATIONS_SCHEMA, TONE_RECORDS_SCHEMA


def _day(text):
    return dt.date.fromisoformat(text)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def feed(spark):
    """2024-01-05 is a Friday. Series D is daily; W is weekly and closes on Fridays."""
    rows = [("D", "2024-01-05", " 1.5", "2024-01-06", "2024-01-06 23:30"),
            ("D", "2024-01-05", " 1.5", "2024-01-06", "2024-01-06 23:30"),
            ("D", "2024-01-05", "9", "2024-02-01", "2024-02-01 01:00"),
            ("D", "2024-01-05", "2.0 ", "2024-02-01", "2024-02-01 02:00"),
            ("D", "2024-01-06", "3", "2024-01-07", "2024-01-07 00:00"),
            ("D", "2024-01-10", "4", "2024-01-11", "2024-02-10 00:00"),
            ("D", "2024-01-11", "5", "2024-01-12", "2024-01-12 00:00"),
            ("D", "2024-01-11", ".", "2024-01-13", "2024-01-13 00:00"),
            ("D", None, "7", "2024-01-13", "2024-01-13 00:00"),
            ("W", "2024-01-05", "1", "2024-01-06", "2024-01-06 00:00"),
            ("X", "2024-01-05", "NaN", "2024-01-06", "2024-01-06 00:00")]
    return spark.createDataFrame([(1, s, d and _day(d), v, _day(r), dt.datetime.fromisoformat(f"{at}+00:00"))
                                  for s, d, v, r, at in rows], OBSERVATIONS_SCHEMA)


def test_revisions_compare_first_and_latest_vintage(feed):
    assert _rows(V.revision_summary(feed)) == [
        (1, "D", _day("2024-01-05"), "1.5", "2.0", 2, 0.5, 26), (1, "D", _day("2024-01-11"), "5", ".", 2, None, 1)]


def test_lag_counts_the_first_vintage_only(feed):
    # lags of D: 1, 1, 31 and 1 days
    assert _rows(V.publication_lag(feed)) == [("D", 4, 1, 31, 1), ("W", 1, 1, 1, 0), ("X", 1, 1, 1, 0)]


def test_calendar_breaks_and_gaps(spark, feed):
    catalog = spark.createDataFrame([("D", "d", None), ("W", "w", "Friday"), ("X", "d", None)],
                                    "series_id string, frequency string, week_end string")
    # D has usable values on Friday, Saturday and Wednesday
    assert _rows(V.frequency_check(V.current_observations(feed), catalog)) == [(1, "D", "d", 3, 1, 4), (1, "W", "w", 1, 0, None)]


def test_coverage_needs_a_usable_value(spark, feed):
    panels = spark.createDataFrame([(1,), (2,)], "panel_id long")
    found = V.catalog_coverage(panels, V.current_observations(feed), ["D", "W", "X"], ["D", "W"], ["W", "X"])
    assert _rows(found) == [(1, "D", True, True, False), (1, "W", True, True, False), (1, "X", False, True, False),
                            (2, "D", False, False, False), (2, "W", False, False, False), (2, "X", False, False, False)]


def test_staleness_looks_back_a_calendar_year(spark):
    long = spark.createDataFrame([(1, "a", _day("2024-02-29"), 1.0), (1, "b", _day("2024-02-28"), 1.0),
                                  (1, "b", _day("2025-03-01"), 1.0)], "panel_id long, series_id string, date date, value double")
    assert _rows(A.staleness_report(long, ["a", "b", "c"], "2025-02-28")) == [
        (1, "a", _day("2024-02-29"), 365, True), (1, "b", _day("2024-02-28"), 366, True), (1, "c", None, None, False)]


@pytest.fixture(scope="module")
def news(spark):
    rows = [(1, "2024-01-01 23:00", "2024-01-02 23:00", "ECON_A;TAX;ECON_A;"), (2, "2024-01-01 10:00", "2024-01-02 10:01", "econ_a"),
            (2, "2024-01-01 10:00", "2024-01-09 10:00", "econ_a"), (3, "2024-01-02 00:00", "2024-01-02 00:59", "TAX; ECON_A"),
            (4, "2024-01-02 00:00", "2024-01-04 01:59", None)]
    return spark.createDataFrame([(i, 1, *(dt.datetime.fromisoformat(f"{x}+00:00") for x in (p, g)), "s", "u", themes, 1.0, 1)
                                  for i, p, g, themes in rows], TONE_RECORDS_SCHEMA)


def test_late_means_more_than_a_day_after_publication(news):
    assert _rows(N.tone_late_arrivals(news)) == [(_day("2024-01-01"), 2, 1, 24), (_day("2024-01-02"), 2, 1, 49)]


def test_theme_codes_count_records_once(news):
    assert _rows(N.theme_code_counts(news)) == [(" ECON_A", 1, False), ("ECON_A", 1, True), ("TAX", 2, False), ("econ_a", 1, False)]
