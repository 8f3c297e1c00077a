"""Daily CSV files of the news source: writing them, and landing them as a typed table.

A file has one record per line, whatever its texts hold: a line break is written as ``\\n`` or ``\\r``, a backslash as
``\\\\`` and NULL as ``\\N``, which no text can be mistaken for. So large files can be read in parts. Commas and quotes
are quoted as usual. Files lie in folders ``file_date=<day>``.

Landing is a stream over the folder, whose checkpoint remembers every file delivered so far. Lines that do not fit the
declared columns are set aside with their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_date
from tidemark.sinks.batches import read_table, write_batch
from tidemark.sources.tables import TONE_RECORDS_SCHEMA

COLUMNS = [tuple(c.split()) for c in TONE_RECORDS_SCHEMA.split(", ")]
NULL, LINE = "\\N", "_line"
_FORMAT = {"sep": ",", "quote": '"', "escape": '"', "nullValue": NULL, "encoding": "UTF-8",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _escaped(c: str) -> Column:
    for char, code in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        c = F.replace(c, F.lit(char), F.lit(code))
    return c


def _unescaped(c: str) -> Column:
    # The text between two escaped backslashes holds all other codes.
    part = F.transform(F.split(c, r"\\\\", -1), lambda x: F.replace(
        F.replace(x, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(part, "\\")


def write_news_files(records: DataFrame, folder: str) -> None:
    """Writes news records as CSV files, grouped by the UTC day they were ingested on. Adds to what is there."""
    def text(name: str, kind: str) -> Column:
        if kind == "STRING":
            return _escaped(F.col(name))
        # Microseconds do not depend on a time zone or a date format.
        return (F.unix_micros(name) if kind == "TIMESTAMP" else F.col(name)).cast("string")

    rows = records.select(*(text(n, k).alias(n) for n, k in COLUMNS), utc_date("ingested_at").alias("file_date"))
    # Few files a day, and still as many tasks as a busy day needs.
    rows.hint("rebalance", "file_date").write.mode("append").partitionBy("file_date").options(**_FORMAT).csv(folder)


def land_news(spark: SparkSession, folder: str, out: str, checkpoint: str) -> None:
    """Lands every file in ``folder`` that was not landed before; lines that are no record go to a quarantine.

    A line is no record if it has too few or too many fields, or if a number or time cannot be read.
    """
    kinds = {"TIMESTAMP": "BIGINT"}
    schema = ", ".join(f"{n} {kinds.get(k, k)}" for n, k in COLUMNS) + f", {LINE} STRING, file_date DATE"
    lines = (spark.readStream.schema(schema).options(**_FORMAT, mode="PERMISSIVE", columnNameOfCorruptRecord=LINE)
             .csv(folder))
    typed = {"TIMESTAMP": F.timestamp_micros, "STRING": _unescaped}
    records = [typed.get(k, F.col)(n).alias(n) for n, k in COLUMNS]

    def land(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()  # an unread line must be looked at together with its fields
        fits = F.col(LINE).isNull() & F.col("record_id").isNotNull()
        write_batch(batch.where(fits).select(*records, "file_date"), f"{out}/records", f"e{epoch_id:012d}")
        write_batch(batch.where(~fits).select("file_date", F.coalesce(LINE, F.lit("")).alias("line")), f"{out}/quarantine",
                    f"e{epoch_id:012d}")
        batch.unpersist()

    (lines.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint).trigger(availableNow=True)
     .start().awaitTermination())


def landed_news(spark: SparkSession, out: str) -> DataFrame | None:
    """The landed records, each once, with the day of the first file that held it."""
    rows = read_table(spark, f"{out}/records")
    if rows is None:
        return None
    rest = [n for n, _ in COLUMNS if n != "record_id"]
    return (rows.groupBy("record_id").agg(F.min(F.struct("file_date", *rest)).alias("r"))
            .select("record_id", *(f"r.{n}" for n in rest), "r.file_date"))


def rejected_lines(spark: SparkSession, out: str) -> DataFrame | None:
    """Lines that were no records, with the day of their file."""
    rows = read_table(spark, f"{out}/quarantine")
    return None if rows is None else rows.select("file_date", "line")
