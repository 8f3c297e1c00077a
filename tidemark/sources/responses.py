"""Raw API responses kept as one file each, as a fetching job lands them.

A file holds the body's text, compressed, and nothing else. Its name carries what the fetch knew about it: payload,
run, panel, time in microseconds, HTTP status, whether there was a body, and series. Reading needs no other table, and
compression gives even an empty response a file with content, which Spark would skip otherwise.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.sinks.batches import exists
from tidemark.sources.payloads import read_payloads
from tidemark.sources.tables import table_path

_NUMBERS = ("payload_id", "run_id", "panel_id", "micros", "status")


def write_responses(payloads: DataFrame, folder: str) -> None:
    """Write every payload into ``folder``, a path that all executors reach. Writing again replaces the same files."""
    has_body = F.when(F.col("body").isNull(), "none").otherwise("body")
    name = F.concat_ws("_", *_NUMBERS, has_body, F.url_encode("series_id"))
    target = folder.rstrip("/")

    def write(rows: Iterator[Row]) -> None:
        from pyarrow.fs import FileSystem

        files, path = FileSystem.from_uri(target)
        files.create_dir(path, recursive=True)
        for row in rows:
            with files.open_output_stream(f"{path}/{row.name}.json.gz", compression=None) as out:
                out.write(gzip.compress((row.body or "").encode(), mtime=0))

    payloads.withColumn("micros", F.unix_micros("fetched_at")).select(name.alias("name"), "body").foreachPartition(write)


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The payload rows of the response files in ``folder``."""
    # Spark gives file names encoded as in a URL, on top of the encoding of the series.
    part = F.split(F.regexp_replace(F.url_decode("_metadata.file_name"), r"\.json\.gz$", ""), "_", len(_NUMBERS) + 2)
    files = spark.read.schema("value string").text(folder, wholetext=True).select("value", part.alias("part"))
    number = {n: F.col("part")[i].cast("bigint") for i, n in enumerate(_NUMBERS)}
    return files.select(
        number["payload_id"].alias("payload_id"), number["run_id"].alias("run_id"), number["panel_id"].alias("panel_id"),
        F.url_decode(F.col("part")[6]).alias("series_id"), F.timestamp_micros(number["micros"]).alias("fetched_at"),
        number["status"].cast("int").alias("status"), F.when(F.col("part")[5] == "body", F.col("value")).alias("body"))


def landed_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The payloads of a data root: its payload table or, where it has none, the files in its ``responses`` folder."""
    table = table_path(root, "payloads")
    return read_payloads(spark, table) if exists(spark, table) else read_responses(spark, f"{root.rstrip('/')}/responses")
