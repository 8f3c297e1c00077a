"""Quality rules for documents and for the hosts they come from.

A document fails by itself when it is very short or mostly repeats itself. Many symbols, repeated lines or words of an
odd length prove little about one document, but much about a host where most documents have them. So documents that break
any rule are counted by host, and each host's rate is shrunk towards what is usual: a beta distribution is fitted to the
rates of all hosts. A host fails when its rate is almost surely too high, so one with three documents is not condemned
for two bad ones. The verdict then applies to all of a host's documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import checkpoint, run_hashes, texts, with_columns, without

MIN_WORDS = 20
#: Largest part of the words, in percent, that may lie in repeated windows of REPEAT_WINDOW words.
MAX_REPEATED, REPEAT_WINDOW = 30, 8
SYMBOLS = b"#*$%&|<>"
#: Rules that count against the host only: symbols for each 100 words, repeated lines in percent, characters in a word.
MAX_SYMBOLS, MAX_DUP_LINES, WORD_LENGTH = 10, 30, (3, 10)
#: A host is dropped when more than this part of its documents breaks a rule, and more than is usual. Its expected rate
#: must lie so many standard deviations above that.
MAX_HOST_RATE, SURE = 0.5, 2.0
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more; the first occurrence counts, too."""
    if len(words) <= window:
        return 0
    h = run_hashes(np.array([*map(xxhash.xxh3_64_intdigest, words)], np.uint64), window)[:len(words) - window + 1]
    ordered = np.sort(h)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    edge = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, h), len(twice) - 1)] == h)
    edge[starts] += 1
    edge[starts + window] -= 1
    return int((np.cumsum(edge) > 0).sum())


def measures(text: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    b = np.frombuffer(text, np.uint8)
    inside = np.count_nonzero(((b & 0xC0) != 0x80) & (b != 32) & ((b < 9) | (b > 13)))  # first bytes of characters
    return (len(words), inside, len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines))


def measure(docs: DataFrame) -> DataFrame:
    """Adds the ``MEASURES`` of ``text`` and whether it failed by itself, ``base_failed``; drops the text."""
    docs = without(docs, *MEASURES, "base_failed")
    schema = with_columns(without(docs, "text").schema, *(T.StructField(n, T.LongType()) for n in MEASURES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.array([measures(t) for t in texts(b)], np.int64).reshape(-1, len(MEASURES))
            kept = [b.column(n) for n in schema.names[:-len(MEASURES)]]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, found.T)], schema.names)

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return docs.mapInArrow(run, schema).withColumn("base_failed", failed)


def breaks_a_rule() -> Column:
    """Whether a measured document counts against its host."""
    n, (shortest, longest) = F.col("n_words"), WORD_LENGTH
    return (F.col("base_failed") | (100 * F.col("n_symbols") > MAX_SYMBOLS * n)
            | (100 * F.col("n_dup_lines") > MAX_DUP_LINES * F.col("n_lines"))
            | ~F.col("word_chars").between(shortest * n, longest * n))


def usual_rate(hosts: DataFrame) -> tuple[float, float]:
    """Mean and strength of the beta prior for hosts of ``n`` documents, ``failed`` of which break a rule.

    The mean is the rate over all documents. The strength, in documents, comes from how far the hosts' rates differ
    beyond what chance explains. Only sums over the hosts come to the driver.
    """
    f, n = F.col("failed").cast("double"), F.col("n").cast("double")
    failed, total, squares, n_squared, n_hosts = (float(x or 0) for x in hosts.agg(
        F.sum(f), F.sum(n), F.sum(f * f / n), F.sum(n * n), F.count("*")).first())
    if not total:
        return 0.0, 1e6
    mean = failed / total
    chance, apart = mean * (1 - mean), squares - failed * mean
    # For equal hosts, (hosts - 1) * chance is expected of ``apart``; what is more comes from real differences.
    free = total - n_squared / total
    real = (apart - (n_hosts - 1) * chance) / free if free > 0 else 0.0
    return mean, min(max(chance / real - 1, 1.0), 1e6) if real > 0 else 1e6


def judge(docs: DataFrame, host: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Adds the measures, ``base_failed``, ``host_rate``, ``host_floor`` and ``kept``.

    ``host_rate`` is the part of the host's documents expected to break a rule, and ``host_floor`` what that part almost
    surely exceeds. A document is kept when neither it nor its host fails. Documents without a host (NULL) are judged as
    one host.
    """
    measured = checkpoint(measure(without(docs, "host_rate", "host_floor", "kept")))
    hosts = measured.groupBy(F.col(host).alias("__host")).agg(
        F.count("*").alias("n"), F.sum(breaks_a_rule().cast("int")).alias("failed"))
    mean, strength = usual_rate(hosts)
    rate, seen = F.col("host_rate"), F.col("n") + strength
    rates = (hosts.withColumn("host_rate", (F.col("failed") + mean * strength) / seen)
             .select("__host", rate, (rate - SURE * F.sqrt(rate * (1 - rate) / (seen + 1))).alias("host_floor")))
    return (measured.join(rates, F.col(host).eqNullSafe(F.col("__host"))).drop("__host")
            .withColumn("kept", ~F.col("base_failed") & (F.col("host_floor") <= max(max_host_rate, mean))))


def document_verdicts(spark, root: str) -> DataFrame:
    """Every document's measures and whether the rules keep it. A document's source is its host."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    return judge(docs).select("doc_id", *MEASURES, "base_failed", "kept", "host_rate", "host_floor")
