"""Payload queries against their result SQL on the project tables."""

import pytest

from tidemark.plans import ingest
from tests.compare import assert_same, duck

CASES = [
    ("payload_verdicts", ingest.payload_verdicts, ingest.PAYLOAD_VERDICTS_SQL),
    ("latest_payloads", ingest.latest_payloads, ingest.LATEST_PAYLOADS_SQL),
    ("payload_landing", ingest.payload_landing, ingest.PAYLOAD_LANDING_SQL),
    ("clean_lenient", ingest.clean_lenient, ingest.CLEAN_LENIENT_SQL),
    ("clean_strict", ingest.clean_strict, ingest.CLEAN_STRICT_SQL),
    ("parse_dates", ingest.parse_dates, ingest.PARSE_DATES_SQL),
    ("duplicate_observations", ingest.duplicate_observations, ingest.DUPLICATE_OBSERVATIONS_SQL),
    ("cleaning_policy_diff", ingest.cleaning_policy_diff, ingest.CLEANING_POLICY_DIFF_SQL),
    ("payload_count_check", ingest.payload_count_check, ingest.PAYLOAD_COUNT_CHECK_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, root, name, job, sql):
    assert_same(job(spark, root), duck(root, sql))
