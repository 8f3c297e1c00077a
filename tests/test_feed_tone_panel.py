"""Feed, tone and alignment queries against their result SQL."""

import pytest

from tidemark.plans import feed, panel, tone
from tests.compare import assert_same, duck

CASES = [
    ("observations_upsert", feed.observations_upsert, feed.OBSERVATIONS_UPSERT_SQL),
    ("catalog_join", feed.catalog_join, feed.CATALOG_JOIN_SQL),
    ("lookback_days", feed.lookback_days, feed.LOOKBACK_DAYS_SQL),
    ("lookback_years", feed.lookback_years, feed.LOOKBACK_YEARS_SQL),
    ("revision_summary", feed.revision_summary, feed.REVISION_SUMMARY_SQL),
    ("publication_lag", feed.publication_lag, feed.PUBLICATION_LAG_SQL),
    ("series_quality_report", feed.series_quality_report, feed.SERIES_QUALITY_REPORT_SQL),
    ("catalog_coverage", feed.catalog_coverage, feed.CATALOG_COVERAGE_SQL),
    ("frequency_check", feed.frequency_check, feed.FREQUENCY_CHECK_SQL),
    ("daily_tone", tone.daily_tone, tone.DAILY_TONE_SQL),
    ("tone_coverage", tone.tone_coverage, tone.TONE_COVERAGE_SQL),
    ("tone_late_arrivals", tone.tone_late_arrivals, tone.TONE_LATE_ARRIVALS_SQL),
    ("theme_code_counts", tone.theme_code_counts, tone.THEME_CODE_COUNTS_SQL),
    ("tone_calendar_series", tone.tone_calendar_series, tone.TONE_CALENDAR_SERIES_SQL),
    ("union_series", panel.union_series, panel.UNION_SERIES_SQL),
    ("date_spine", panel.date_spine, panel.DATE_SPINE_SQL),
    ("calendar_spine", panel.calendar_spine, panel.CALENDAR_SPINE_SQL),
    ("spine_join", panel.spine_join, panel.SPINE_JOIN_SQL),
    ("pivot_series", panel.pivot_series, panel.PIVOT_SERIES_SQL),
    ("forward_fill", panel.forward_fill, panel.FORWARD_FILL_SQL),
    ("complete_cases", panel.complete_cases, panel.COMPLETE_CASES_SQL),
    ("align_panel", panel.align_panel, panel.ALIGN_PANEL_SQL),
    ("align_calendar", panel.align_calendar, panel.ALIGN_CALENDAR_SQL),
    ("weekly_resample", panel.weekly_resample, panel.WEEKLY_RESAMPLE_SQL),
    ("weekly_panel", panel.weekly_panel, panel.WEEKLY_PANEL_SQL),
    ("staleness_report", panel.staleness_report, panel.STALENESS_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, root, name, job, sql):
    assert_same(job(spark, root), duck(root, sql))
