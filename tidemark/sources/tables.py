"""Reading the project's Parquet tables by name.

Each table is one Parquet file or folder under a root path. Only the
columns and rows a query uses are read: Catalyst pushes projections and
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("indicator_catalog", "panels", "fetch_runs", "payloads", "observations", "tone_records")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the data root as a DataFrame."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables under one root: ``Tables(spark, root).observations``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


# Declared schemas of the feeds that also arrive as streams.
OBSERVATIONS_SCHEMA = (
    "panel_id BIGINT, series_id STRING, obs_date DATE, value STRING, realtime_start DATE, loaded_at TIMESTAMP")
TONE_RECORDS_SCHEMA = (
    "record_id BIGINT, panel_id BIGINT, published_at TIMESTAMP, ingested_at TIMESTAMP, source STRING, "
    "doc_url STRING, themes STRING, tone DOUBLE, volume BIGINT")
PAYLOADS_SCHEMA = (
    "payload_id BIGINT, run_id BIGINT, panel_id BIGINT, series_id STRING, fetched_at TIMESTAMP, "
    "status INT, body STRING")
