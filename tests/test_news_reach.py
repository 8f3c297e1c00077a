"""Outlets over spans of days, and news with the indicators known at the time."""

import datetime as dt

from tidemark.operators.context import known_value_steps
from tidemark.plans import tone
from tidemark.sources.tables import OBSERVATIONS_SCHEMA
from tests.compare import assert_same, duck, spark_rows


def test_outlets_of_four_weeks(spark, root):
    key = ["panel_id", "date"]
    exact = duck(root, tone.OUTLET_REACH_SQL)
    exact["date"] = exact["date"].dt.date
    both = spark_rows(tone.tone_outlet_reach(spark, root)).merge(exact, on=key, suffixes=("", "_exact"))
    assert len(both) == len(exact) and (both["records"] == both["records_exact"]).all()
    few = both["sources_exact"] < 10
    assert (both["sources"] == both["sources_exact"])[few].all()
    assert ((both["sources"] - both["sources_exact"]).abs() <= 0.05 * both["sources_exact"]).mean() >= 0.95


def test_one_day_of_outlets_is_the_coverage(spark, small_root):
    assert_same(tone.tone_outlet_reach(spark, small_root, days=1), spark_rows(tone.tone_coverage(spark, small_root)))


def test_news_context_matches_result_sql(spark, root):
    assert_same(tone.news_indicator_context(spark, root), duck(root, tone.NEWS_INDICATOR_CONTEXT_SQL))


def test_latest_known_value_goes_back_when_revised_to_missing(spark):
    """Made-up vintages: (obs day, value, start of vintage, day of arrival)."""
    rows = [(1, "1", 2, 2), (5, "5", 6, 6), (3, "3", 4, 8), (5, ".", 9, 9), (5, "4", 7, 10), (3, "NaN", 11, 11), (7, "7", 12, 12), (1, "9", 13, 13)]
    obs = spark.createDataFrame([(1, "S", dt.date(2024, 1, d), v, dt.date(2024, 1, s), dt.datetime(2024, 1, a, tzinfo=dt.UTC)) for d, v, s, a in rows],
                                OBSERVATIONS_SCHEMA)
    day = dt.datetime(2024, 1, 1, tzinfo=dt.UTC).timestamp() * 1e6 - 86.4e9
    assert sorted(((r.since - day) / 86.4e9, r.value) for r in known_value_steps(obs).collect()) == [
        (2, 1.0), (6, 5.0), (9, 3.0), (11, 1.0), (12, 7.0)]
