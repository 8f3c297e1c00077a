"""Hand-sized fixtures: cleaning and verdict edge cases, alignment, tone and output formats.

All rows here are made up for the tests.
"""

import datetime as dt
import json
import math

import pytest

from tidemark.operators import align as A
from tidemark.operators import payloads as P
from tidemark.operators import tone as N
from tidemark.plans import index as I

G = '{"date":"2024-01-01","value":"1.5"}'


def _body(*records):
    return '{"count":%d,"observations":[%s]}' % (len(records), ",".join(records))


# (status, body, lenient values, verdict, strict values)
CASES = [
    (200, _body(G, '{"date":"2024-01-02","value":"."}', '{"date":"2024-01-02","value":"abc"}'), [1.5], "ok", [1.5]),
    (200, _body(G, G), [1.5, 1.5], "ok", [1.5, 1.5]),
    (200, _body(G, '{"date":"2024-01-02","value":"NaN"}'), [1.5], "ok", [1.5, "nan"]),
    (200, _body(G, '{"date":"2024-01-02","value":"inf"}'), [1.5, "inf"], "ok", [1.5, "inf"]),
    (200, _body(G, '{"date":"2024-01-02","value":"1d"}'), [1.5], "ok", [1.5]),
    (200, _body(G, '{"value":"."}'), [1.5], "ok", [1.5]),
    (200, _body(G, '{"date":"soon","value":"2"}'), [], "ok", [1.5, 2.0]),
    (200, _body(G, '{"date":"2024-01-02","value":null}'), [1.5], "malformed_record", []),
    (200, _body(G, '{"value":"2"}'), [1.5], "malformed_record", []),
    (200, _body('{"date":"2024-01-02","value":"."}'), [], "empty", []),
    (200, _body(), [], "empty", []),
    (200, '{"error":"x"}', [], "missing_observations", []),
    (200, "not json", [], "bad_json", []),
    (429, _body(G), [], "http_error", []),
    (200, _body(G, '"just text"'), [1.5], "malformed_record", []),
    (200, _body(G, '{"date":"2024-01-02","value":true}'), [1.5], "malformed_record", []),
    (200, _body(G, '{"date":"2024-01-02","value":2.50}'), [1.5, 2.5], "ok", [1.5, 2.5]),
    (200, '{"observations":"x"}', [], "missing_observations", []),
    (200, None, [], "bad_json", []),
    (200, " ", [], "bad_json", []),
    (200, _body(G) + " trailing", [], "bad_json", []),
    (200, _body(G) + _body(G), [], "bad_json", []),
    (200, _body(G).replace('"', "'"), [], "bad_json", []),
    (200, _body(G) + '],"z":[1', [], "bad_json", []),
    (200, _body(G) + "],[1", [], "bad_json", []),
    (200, _body(G, '{"date":"2024-01-02","value":"2.5\\n"}'), [1.5], "ok", [1.5]),
    (200, _body(G, '{"date":"2024-01-02\\n","value":"2"}'), [], "ok", [1.5, 2.0]),
    (200, _body('{"date":"2024-01-01","value":1e3}', '{"date":"2024-01-02","value":1000.0}'), [1000.0, 1000.0], "ok",
     [1000.0, 1000.0]),
]


def _payloads(spark):
    rows = [(i, 1, 1, "S", dt.datetime(2024, 1, 3), status, body) for i, (status, body, *_rest) in enumerate(CASES)]
    return spark.createDataFrame(rows, "payload_id long, run_id long, panel_id long, series_id string, "
                                       "fetched_at timestamp, status int, body string")


def _vals(rows):
    out = {}
    for pid, v in rows:
        out.setdefault(pid, []).append("nan" if math.isnan(v) else "inf" if math.isinf(v) else v)
    return out


def test_verdicts_and_both_cleaning_policies(spark):
    df = _payloads(spark)
    verdicts = {r["payload_id"]: r["verdict"] for r in P.judge(P.payload_checks(df), None).collect()}
    lenient = _vals([(r["payload_id"], r["value"]) for r in P.clean_lenient(df).orderBy("payload_id", "pos").collect()])
    strict = _vals([(r["payload_id"], r["v"]) for r in P.clean_strict(df).orderBy("payload_id", "pos").collect()])
    for i, (_, _, want_lenient, want_verdict, want_strict) in enumerate(CASES):
        assert verdicts[i] == want_verdict, i
        assert lenient.get(i, []) == want_lenient, i
        assert strict.get(i, []) == want_strict, i


def test_landing_keeps_raw_text_and_quarantines_the_rest(spark):
    df = _payloads(spark)
    landed = P.landed_records(df).collect()
    by_id = {}
    for r in landed:
        by_id.setdefault(r["payload_id"], []).append((r["pos"], r["date_text"], r["value_text"]))
    assert by_id[7] == [(0, "2024-01-01", "1.5"), (1, "2024-01-02", None)]
    assert by_id[16] == [(0, "2024-01-01", "1.5"), (1, "2024-01-02", "2.5")]
    assert by_id[25][1][2] == "2.5\n"
    assert [r[2] for r in by_id[27]] == ["1000", "1000"]
    rejected = {r["payload_id"]: r["verdict"] for r in P.quarantine(df).collect()}
    assert rejected == {10: "empty", 11: "missing_observations", 12: "bad_json", 13: "http_error",
                        17: "missing_observations", **dict.fromkeys(range(18, 25), "bad_json")}


def test_alignment(spark):
    rows = [("2023-01-07", "w", 9.0), ("2024-01-01", "a", 1.0), ("2024-01-02", "a", 5.0), ("2024-01-02", "a", 2.0),
            ("2024-01-03", "w", 10.0), ("2024-01-04", "a", 3.0), ("2024-01-06", "z", 99.0),
            ("2024-01-08", "w", 20.0), ("2024-01-09", "a", 7.0)]
    long = spark.createDataFrame([(1, s, dt.date.fromisoformat(d), v) for d, s, v in rows],
                                 "panel_id long, series_id string, date date, value double")
    out = A.align_panel(long, ["a", "w"], "2024-01-08").orderBy("date").collect()
    assert [(r["date"].isoformat(), r["a"], r["w"]) for r in out] == [
        ("2024-01-03", 5.0, 10.0), ("2024-01-04", 3.0, 10.0), ("2024-01-06", 3.0, 10.0), ("2024-01-08", 3.0, 20.0)]


def test_daily_tone_weights_by_volume_and_skips_look_alikes(spark):
    ts = dt.datetime(2024, 1, 2, 10)
    rows = [(1, 1, ts, ts, "a", "u", "ECON_A", 2.0, 1), (2, 1, ts, ts, "a", "u", "TAX;ECON_B", -1.0, 3),
            (3, 1, ts, ts, "b", "u", "NONECON_C", 5.0, 100), (2, 1, ts, ts, "a", "u", "TAX;ECON_B", -1.0, 3),
            (4, 1, ts, ts, "b", "u", "econ_x;SOCIO_ECON_Y;ECON-Z", 9.0, 9), (5, 1, ts, ts, "b", "u", None, 1.0, 1)]
    df = spark.createDataFrame(rows, "record_id long, panel_id long, published_at timestamp, ingested_at timestamp, "
                                     "source string, doc_url string, themes string, tone double, volume long")
    out = N.daily_tone(df).collect()
    assert len(out) == 1 and out[0]["records"] == 2
    assert out[0]["tone"] == pytest.approx(-0.25)


def test_weekly_labels_and_calendar_spine(spark):
    long = spark.createDataFrame([(1, "s", dt.date(2024, 1, 2), 1.0), (1, "s", dt.date(2024, 1, 3), 3.0),
                                  (1, "s", dt.date(2024, 1, 4), 8.0)],
                                 "panel_id long, series_id string, date date, value double")
    weeks = {r["week"].isoformat(): r["value"] for r in A.weekly_resample(long).collect()}
    assert weeks == {"2024-01-03": 2.0, "2024-01-10": 8.0}
    days = A.resample(long.union(long.selectExpr("panel_id", "series_id", "date", "value + 1")), "day").collect()
    assert {(r["day"].isoformat(), r["value"], r["n"]) for r in days} == {
        ("2024-01-02", 1.5, 2), ("2024-01-03", 3.5, 2), ("2024-01-04", 8.5, 2)}
    with pytest.raises(ValueError):
        A.resample(long, "month")
    panels = spark.createDataFrame([(1,)], "panel_id long")
    days = [r["date"].isoformat() for r in A.calendar_spine(panels, "2024-03-01", 3).orderBy("date").collect()]
    assert days == ["2024-02-28", "2024-02-29", "2024-03-01"]


def test_records_and_report_formats(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 2), 1 / 3, None, -0.004)],
                               "panel_id long, date date, score double, pc1 double, pc2 double")
    rec = json.loads(I.records(df).first()["record"])
    assert rec == {"date": 1704153600000, "score": 0.3333333333, "pc1": None, "pc2": -0.004}
    rep = I.report(df).first()
    assert (rep["date_text"], rep["score_text"], rep["pc1_text"], rep["pc2_text"]) == ("2024-01-02", "0.33", None, "-0.00")


def test_response_files_round_trip(spark, scratch):
    import os
    import tempfile

    from tidemark.sources.payloads import read_response_files
    os.makedirs(scratch, exist_ok=True)
    base = tempfile.mkdtemp(prefix="responses-", dir=scratch)
    bodies = {"A": _body(G, '{"date":"2024-01-02","value":"2"}'), "B": '{"error":"x"}'}
    for sid, body in bodies.items():
        os.makedirs(f"{base}/series_id={sid}")
        with open(f"{base}/series_id={sid}/response.json", "w") as f:
            f.write(body)
    df = read_response_files(spark, base)
    got = {r["series_id"]: r["body"] for r in df.collect()}
    assert got == bodies
    verdicts = {r["series_id"]: r["verdict"] for r in P.judge(P.payload_checks(df), None).collect()}
    assert verdicts == {"A": "ok", "B": "missing_observations"}
