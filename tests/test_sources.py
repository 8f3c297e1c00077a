"""News files and long panels."""

import datetime as dt
import random

from tidemark.operators import align as A
from tidemark.operators import tone as N
from tidemark.plans import events
from tidemark.sources.news_files import land_news, landed_news, rejected_lines, write_news_files
from tidemark.sources.tables import TONE_RECORDS_SCHEMA
from pyspark.sql import functions as F
from tests.compare import assert_same, duck, spark_rows

# Texts made up to look like parts of a CSV file.
AWKWARD = ['a,b;"c"', "back\\slash\\", "two\nlines\r\n", "\\N", "\\n", "\\\\n", "", None, "  outer  ", "Ünïcode 漢字", '"', "\\\"", ",", "NULL"]


def test_news_files_keep_every_value(spark, scratch):
    base, day = f"{scratch}/news-{random.random()}", dt.datetime(2026, 6, 1, 23, 59, 59, 123456)
    tones = [0.1 + 0.2, float("nan"), float("inf"), float("-inf"), -0.0, 1e-300, None]
    rows = [(i, None if i % 5 == 0 else i, day, day + dt.timedelta(hours=i), text, AWKWARD[-i], text, tones[i % 7], None if i % 3 else i)
            for i, text in enumerate(AWKWARD)]
    records = spark.createDataFrame([*rows, rows[3]], TONE_RECORDS_SCHEMA)
    write_news_files(records, f"{base}/files")
    land_news(spark, f"{base}/files", f"{base}/out", f"{base}/checkpoint")
    first = spark_rows(landed_news(spark, f"{base}/out"))
    expected = records.distinct().withColumn("file_date", F.to_date("ingested_at"))
    assert_same(landed_news(spark, f"{base}/out"), spark_rows(expected), digits=400)
    write_news_files(records, f"{base}/files")  # the same records in further files
    spark.createDataFrame([("1,2",), ("x,1,0,0,a,b,c,1.5,1",), ("70,1,0,0,a,b,c,much,1",)], "line string").write.text(
        f"{base}/files/file_date=2026-07-01")
    land_news(spark, f"{base}/files", f"{base}/out", f"{base}/checkpoint")
    assert_same(landed_news(spark, f"{base}/out"), first, digits=400)
    assert sorted(r.line for r in rejected_lines(spark, f"{base}/out").collect()) == ["1,2", "70,1,0,0,a,b,c,much,1", "x,1,0,0,a,b,c,1.5,1"]


def test_tone_is_the_same_from_files(spark, scratch, root):
    base, records = f"{scratch}/news-{random.random()}", spark.read.parquet(f"{root}/tone_records.parquet")
    write_news_files(records, f"{base}/files")
    land_news(spark, f"{base}/files", f"{base}/out", f"{base}/checkpoint")
    assert_same(N.daily_tone(landed_news(spark, f"{base}/out")), spark_rows(N.daily_tone(records)))


def test_fill_in_buckets_equals_plain_fill(spark):
    rng = random.Random(8)
    rows = [(k, t, rng.choice([None, None, float(t)]), rng.choice([None] * 9 + [1.0])) for k in (1, 2, None) for t in rng.sample(range(500), 120)]
    panel = spark.createDataFrame(rows, "panel_id long, date int, a double, b double")
    plain = spark_rows(A.forward_fill(panel, ["a", "b"]))
    for width in (1, 7, 1000):
        assert_same(A.forward_fill(panel, ["a", "b"], bucket=F.floor(F.col("date") / width)), plain)


def test_event_panel_matches_result_sql(spark, root):
    assert_same(events.event_time_panel(spark, root), duck(root, events.EVENT_TIME_PANEL_SQL))
